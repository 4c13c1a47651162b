"""Column expressions for text, markup, cricket notation and statistics."""
