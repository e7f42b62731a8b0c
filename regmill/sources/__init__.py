"""Readers for stored tables, landing folders and XML files."""
