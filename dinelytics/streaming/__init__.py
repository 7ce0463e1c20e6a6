"""Incremental ingest and refresh as delivery files land."""
