"""Column expressions and numeric helpers used by the operators."""
