"""Continuous versions of the ingest and load jobs over newly landed files."""
