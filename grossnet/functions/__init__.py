"""Column expressions: fiscal calendar and exact money arithmetic."""
