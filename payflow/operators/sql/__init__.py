"""Reference SQL (DuckDB dialect) stating what several queries return."""
