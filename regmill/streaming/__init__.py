"""Incremental jobs that keep tables up to date and can be safely interrupted at any point."""
