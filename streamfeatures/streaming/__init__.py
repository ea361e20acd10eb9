"""Structured Streaming sinks, drains and the streaming ride jobs."""
