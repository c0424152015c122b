"""Column expressions for parsing exported text and rendering values as text."""
