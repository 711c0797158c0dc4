"""Structured Streaming jobs.

Each `start_*` function returns its running query. By default the query processes all available data and stops,
so it can be scheduled; with an `interval` it runs indefinitely. In both modes it resumes from its checkpoint.
"""
