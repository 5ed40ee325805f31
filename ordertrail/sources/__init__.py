"""Readers and writers: typed table scans, header CSV extracts, replication tables."""
