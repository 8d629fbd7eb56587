"""Batch job entry points that read from input paths and write to directories or tables."""
