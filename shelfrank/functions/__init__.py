"""Column expressions, and Arrow/NumPy conversions for executor-side code."""
