SELECT * FROM enriched_pattern
