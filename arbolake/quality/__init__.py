"""Read-only data quality reports for responses, raw files, checkpoints and bronze rows."""
