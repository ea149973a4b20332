"""Structured Streaming jobs: file-fed loads, live rollups, window counts, routing and scoring."""
