"""Column expressions for exact ratios, UTC date arithmetic and task-level business rules."""
