"""Structured Streaming over the API page log."""
