"""Structured Streaming jobs over the review feed."""
