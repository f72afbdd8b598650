"""Column expressions for cleaning, parsing and formatting individual values."""
