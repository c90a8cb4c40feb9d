"""Readers and writers for text formats, change feeds and tables that are updated in batches."""
