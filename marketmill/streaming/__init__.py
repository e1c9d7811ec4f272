"""Structured Streaming jobs for the live event stream and incoming file uploads."""
