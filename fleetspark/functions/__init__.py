"""Column expressions that parse and clean manually entered values, using only built-in Spark functions."""
