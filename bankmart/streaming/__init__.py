"""Structured Streaming versions of landing, deduplication, the daily marts,
velocity alerts and the corrections upsert."""
