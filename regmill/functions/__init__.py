"""Column functions for dates, file names, identifiers and XML text."""
