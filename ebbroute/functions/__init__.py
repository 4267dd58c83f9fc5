"""Column expressions for positions, cells and map tags."""
