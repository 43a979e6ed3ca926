"""DataFrame operators: joins, enrichment, alert rules, windows, sequences,
deduplication, profiles and sketches.  Each works on batch and, where the
operation allows it, on streaming DataFrames."""
