"""Readers and writers: landed tables, catalog tables, topic folders, NDJSON exports."""
