"""Structured Streaming jobs. Each has its own checkpoint and resumes exactly where it stopped."""
