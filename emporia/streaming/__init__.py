"""Structured Streaming jobs: landed-file ingestion and change-feed upserts."""
