"""Column expressions composed of built-in functions, so Spark can optimise and compile them."""
