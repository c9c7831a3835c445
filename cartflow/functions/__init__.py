"""Column expressions used by every layer."""
