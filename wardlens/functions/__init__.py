"""Column expressions for time arithmetic, text search and clinical definitions."""
