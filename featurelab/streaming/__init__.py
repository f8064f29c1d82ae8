"""Structured Streaming jobs that incrementally update features, scores, metrics and models."""
