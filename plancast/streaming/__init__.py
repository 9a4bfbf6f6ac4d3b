"""Structured Streaming jobs: incremental ingestion and edit tracking."""
