"""Readers and writers for tables, settings, files, databases and stored reports."""
