"""Structured Streaming jobs. Each takes its locations as arguments and resumes from a checkpoint."""
