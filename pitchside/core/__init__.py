"""Domain-independent Spark utilities for sessions, scratch storage, ordering and skew handling."""
