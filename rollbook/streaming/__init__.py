"""Structured Streaming jobs that update results incrementally as data arrives."""
