"""Column expressions for text parsing, dates and times, building labels and geometry."""
