"""Structured Streaming: flow ingestion and running class counts."""
