"""Column expressions and the JSON page decoder."""
