"""Incremental jobs on Structured Streaming with restartable, bucketed state."""
