"""Structured Streaming jobs over the sales feed, their sinks and state."""
