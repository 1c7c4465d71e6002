"""Reports on the state of a lake. Each report takes DataFrames and returns a DataFrame."""
