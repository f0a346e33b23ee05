"""Readers and writers for delimited exports, dictionaries, rankings, samples, logs and stored tables."""
