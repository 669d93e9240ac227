"""DataFrame -> DataFrame operators: projection, filters, dedup, cleaning, reports."""
