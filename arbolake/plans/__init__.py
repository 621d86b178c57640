"""Jobs that combine operators to update data lake tables."""
