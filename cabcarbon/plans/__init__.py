"""End-to-end jobs: files to raw, raw to clean, clean to enriched, enriched to reports."""
