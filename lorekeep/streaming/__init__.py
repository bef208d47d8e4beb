"""Structured Streaming jobs: page extraction, link in-degree and a live spell index."""
