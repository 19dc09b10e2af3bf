"""Column expressions composed of built-in Spark functions. Input columns are passed by name."""
