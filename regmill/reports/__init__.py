"""Data quality checks and supervisory reports, implemented as DataFrame transformations."""
