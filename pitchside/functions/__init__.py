"""Column expressions for JSON, time, text and document formats."""
