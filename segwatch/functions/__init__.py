"""Column expressions: text canonicalisation, derived dimensions, dates, error metrics."""
