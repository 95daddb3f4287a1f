"""Ingestion of the raw exports into typed tables, and upserts that keep the current tables."""
