"""Incremental collection, ingestion and analysis of weekly disease surveillance series on Spark."""

__version__ = "0.1.0"
