"""Structured Streaming jobs over release rows as they arrive."""
