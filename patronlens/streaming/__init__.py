"""Structured Streaming jobs that incrementally update stored tables.

Each `start_` function takes streaming DataFrames and the location of its target table, and returns
the running query. Without an `interval`, the query processes all available data and stops. When
restarted with the same location, it resumes from its checkpoint without data loss or duplicates.

Purchases and reviews can arrive months late and must still be counted, so no job sets a watermark.
"""
