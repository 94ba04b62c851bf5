"""DataFrame operators: cleaning, screening, star schema, reports, checks and analytics."""
