"""Incremental loads and live monitors on Structured Streaming."""
