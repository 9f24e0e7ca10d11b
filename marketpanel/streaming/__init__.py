"""Structured Streaming jobs: landed records processed as they arrive."""
