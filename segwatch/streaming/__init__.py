"""Structured Streaming jobs that keep daily tables current as order records arrive."""
