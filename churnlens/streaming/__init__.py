"""Structured Streaming ingestion and running per-customer state."""
