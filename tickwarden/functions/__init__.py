"""Column expressions for exact decimal and date arithmetic, JSON parsing and report formatting."""
