"""Whole jobs (ingest, warehouse load) and the query catalogue over a table folder."""
