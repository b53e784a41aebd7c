"""Readers and writers for input tables, text files, zip archives, CSV exports and stored results."""
