"""Column expressions that parse the delimited text fields of an article record."""
