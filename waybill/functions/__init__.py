"""Column expressions for business rules: time, stages, tariff and measures."""
