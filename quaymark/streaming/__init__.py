"""Structured Streaming jobs that update tables as export files and feed messages arrive."""
