"""Column expressions and calendar rules."""
