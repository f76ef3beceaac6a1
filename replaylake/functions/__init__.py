"""Column expressions for timestamps, video references, business rules and text rendering."""
