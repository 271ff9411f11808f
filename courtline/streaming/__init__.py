"""Structured Streaming jobs that keep the history and summaries current."""
