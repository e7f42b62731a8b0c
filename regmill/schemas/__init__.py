"""Derive Spark schemas and validation rules from a release's XSDs."""
