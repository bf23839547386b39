"""Structured Streaming jobs over an arriving delivery of expression files."""
