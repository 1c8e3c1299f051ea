"""Structured Streaming sources, stateful operators and restart-safe sinks."""
