"""Column expressions for timestamps, amounts, and JSON and CSV parsing."""
