"""Column expressions and declared schemas."""
