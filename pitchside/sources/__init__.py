"""Readers and writers for raw responses, archives, tables and the match store."""
