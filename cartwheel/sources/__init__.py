"""Readers and writers: declared-schema table scans, CSV ingest and repair, report export."""
