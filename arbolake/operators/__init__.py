"""Reusable DataFrame transformations for data collection and ingestion."""
