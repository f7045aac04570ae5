"""Column expressions: labels, split hashes, number parsing and array-vector helpers."""
