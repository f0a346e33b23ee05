"""Structured Streaming jobs that incrementally update samples, metrics and run states."""
