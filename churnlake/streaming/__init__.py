"""Structured Streaming jobs: topic ingest, feature feed and live scoring."""
