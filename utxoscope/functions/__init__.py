"""Column expressions: exact amounts, address derivation and height ranges."""
