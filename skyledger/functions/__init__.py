"""Column expressions composed only of Spark built-in functions, so they run inside the JVM."""
