"""Readers and writers: the landed tables, the JSON log scan, stored tables."""
