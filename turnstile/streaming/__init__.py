"""Structured Streaming jobs over the swipe message stream."""
