"""Column expressions for parsing raw strings, lending rules and report measures."""
