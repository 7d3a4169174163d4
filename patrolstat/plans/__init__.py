"""Report plans: each job takes tables (or a data folder) and returns a DataFrame."""
