"""Structured Streaming versions of the scheduled jobs. Each resumes from a checkpoint stored next to its table."""
