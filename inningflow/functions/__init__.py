"""Column expressions: text, numbers, dates, odds and markup extraction."""
