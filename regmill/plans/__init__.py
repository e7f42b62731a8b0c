"""Bronze and silver table definitions. Each supports both batch and streaming input."""
