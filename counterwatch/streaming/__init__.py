"""Incremental monitoring with Structured Streaming."""
