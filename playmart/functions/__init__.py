"""Column expressions for cleaning, time and text."""
