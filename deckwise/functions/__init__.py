"""Column expressions for cards, dates, JSON lines and text formats."""
