"""Column expressions: tokenising, chi-square arithmetic, hash-based splits."""
