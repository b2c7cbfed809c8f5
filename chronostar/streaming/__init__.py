"""Structured Streaming jobs: the monthly update feed applied batch by batch."""
