"""Structured Streaming jobs: live ingest, live indicators and their replay-safe state."""
