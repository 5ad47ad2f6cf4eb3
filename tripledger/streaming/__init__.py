"""Structured Streaming jobs over landed trip files."""
