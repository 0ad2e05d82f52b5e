"""Structured Streaming jobs: the sales job, its replay source and reports."""
