"""Structured Streaming jobs over the feeds of site edits and uploads."""
