"""Structured Streaming and restartable incremental forms of the jobs."""
