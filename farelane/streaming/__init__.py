"""Structured Streaming jobs. Each resumes from its checkpoint when given the same warehouse."""
