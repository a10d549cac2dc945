"""Structured Streaming jobs over the live feed, incident reports and landing files."""
