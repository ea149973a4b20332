"""Readers and writers: typed table scans, file formats, ingest layouts and generators."""
