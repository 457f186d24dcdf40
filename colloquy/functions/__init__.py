"""Column expressions: epoch conversion, trailing windows, JSON key presence."""
