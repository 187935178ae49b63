"""Column expressions. Everything here is built-in Spark SQL and runs in the JVM."""
