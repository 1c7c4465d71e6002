"""Batch jobs. Each takes a `Lake`, writes its output atomically and returns the write result."""
