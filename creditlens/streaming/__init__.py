"""Structured Streaming jobs over the loan status change feed and loan loads."""
