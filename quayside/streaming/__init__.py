"""Incremental jobs on Structured Streaming file sources with checkpoints."""
