"""Readers and writers: CSV uploads, staging folders, catalog tables and databases."""
