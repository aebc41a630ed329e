"""Column expressions for parsing raw strings, date arithmetic and credit metrics."""
