"""Structured Streaming versions of the jobs that benefit from incremental updates between batch runs."""
