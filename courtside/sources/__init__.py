"""Readers and writers: landed files, JSON records, pages, catalog tables."""
