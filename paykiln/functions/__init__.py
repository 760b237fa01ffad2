"""Column expressions, all evaluated natively by Spark."""
