"""Incremental jobs: the report snapshot, the change merge and running counts
kept up to date while sheet rows and changes arrive as streams."""
