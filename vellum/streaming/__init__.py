"""Restartable Structured Streaming jobs over arriving snapshot, manifest and log files."""
