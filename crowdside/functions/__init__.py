"""Column expressions built only from Spark's built-in functions, so they all run in the JVM."""
