"""Structured Streaming jobs that incrementally update stored tables and recover from restarts."""
