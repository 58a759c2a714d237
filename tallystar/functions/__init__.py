"""Column expressions for string parsing, date keys and exact monetary arithmetic."""
