"""Structured Streaming jobs over landed polls. None of them drops late-arriving polls."""
