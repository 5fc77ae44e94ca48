"""Structured Streaming jobs over landed pages and the run stage log."""
