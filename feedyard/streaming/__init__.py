"""Structured Streaming jobs: running counts, index copies, archives, merges."""
