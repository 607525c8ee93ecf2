"""``DataFrame -> DataFrame`` operators: cleaning, lookup, enrichment, checks and reports."""
