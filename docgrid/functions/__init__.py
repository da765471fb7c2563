"""Column expressions for text, column names, Brazilian number and date formats, and timestamps."""
