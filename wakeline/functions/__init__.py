"""Column expressions for values, text parsing, timestamps, file names, geodesy and metrics."""
