"""Column expressions for the formulas. These perform no shuffles or I/O."""
