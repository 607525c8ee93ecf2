"""Structured Streaming versions of ingest, enrichment, reports and checks."""
