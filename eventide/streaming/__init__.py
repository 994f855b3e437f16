"""Structured Streaming jobs: event ingest, request scoring and windowed feature counts."""
