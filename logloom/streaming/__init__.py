"""Structured Streaming versions of the ingestion and monitoring jobs."""
