"""Structured Streaming jobs: change ingest, current state, monitors and refreshes."""
