"""Column expressions: date arithmetic, money parsing and text normalization."""
