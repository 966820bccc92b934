"""Structured Streaming jobs: continuously maintained reports and post capture."""
