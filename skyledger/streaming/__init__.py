"""Structured Streaming forms of the request and access-log jobs."""
