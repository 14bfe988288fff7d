"""Storage-agnostic table operators that take DataFrames and return a DataFrame."""
