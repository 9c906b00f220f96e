"""Structured Streaming jobs with checkpointed sinks."""
