"""Structured Streaming sync of arriving change files."""
