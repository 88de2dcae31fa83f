"""Structured Streaming jobs; each has a batch form over the whole table that gives the same
final result."""
