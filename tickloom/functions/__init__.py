"""Column expressions composed of Spark built-in functions. None raises on invalid input."""
