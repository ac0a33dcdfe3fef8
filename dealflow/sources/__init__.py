"""Readers and writers: stored tables, landed export files, snapshot, CSV export."""
