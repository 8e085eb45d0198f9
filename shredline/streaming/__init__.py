"""Structured Streaming ingestion and change export."""
