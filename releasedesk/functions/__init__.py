"""Column expressions that use only Spark built-in functions, so all processing stays in the JVM."""
