"""Structured Streaming steps that update stored tables with exactly-once semantics across restarts."""
