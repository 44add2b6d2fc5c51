"""DataFrame operators: cleaning, enrichment, marts and reports."""
