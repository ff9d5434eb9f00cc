"""Spark jobs that count, rank and track name mentions in news articles."""

__version__ = "0.1.0"
