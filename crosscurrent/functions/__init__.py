"""Column expressions and small per-document helpers used by the operators."""
