"""Column expressions: scalar cleaning rules and array (tensor) expressions."""
