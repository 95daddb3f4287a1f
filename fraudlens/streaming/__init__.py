"""Structured Streaming versions of the ingestion, scoring and monitoring jobs."""
