"""Column expressions used across the warehouse."""
