"""Column functions: JSON line handling, typed conversion, money and time."""
