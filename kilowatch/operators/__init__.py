"""Table-to-table steps: each function maps DataFrames to a DataFrame."""
