"""Column-expression helpers and small driver-side statistical functions."""
