"""Readers and writers for stored tables, CSV directories and the extract service."""
