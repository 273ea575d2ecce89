"""Column expressions for string parsing, calendar attributes, labels and monetary arithmetic."""
