"""Reading raw exports and layer tables, and writing tables."""
