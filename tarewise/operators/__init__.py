"""DataFrame operators: each takes tables or frames and returns a DataFrame."""
