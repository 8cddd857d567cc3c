"""Readers and writers: source tables, the change feed, landed files and bronze."""
