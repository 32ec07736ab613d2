"""Structured Streaming jobs: checkpointed ingestion and per-batch merges."""
