"""Spark pipelines that turn raw football provider responses into tables, analytics and reports."""

__version__ = "0.1.0"
