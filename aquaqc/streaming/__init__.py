"""Incremental QC jobs: batch merges and Structured Streaming queries with partitioned state."""
