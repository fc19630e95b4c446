"""Column expressions for string parsing, monetary arithmetic, dates and text."""
