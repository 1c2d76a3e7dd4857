"""Structured Streaming variants of the encoding and matching jobs."""
