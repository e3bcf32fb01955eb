"""Column expressions and the functions that SQL users call by name."""
