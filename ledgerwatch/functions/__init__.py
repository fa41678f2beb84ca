"""Column expressions and ordered-sequence helpers shared by the operators."""
