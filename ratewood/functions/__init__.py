"""Column expressions and aggregates, all evaluated natively in the JVM."""
