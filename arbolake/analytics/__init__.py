"""Epidemiological tables and models computed from bronze rows."""
