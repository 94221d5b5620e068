"""Jobs and reports: each takes a tables folder and returns a DataFrame."""
