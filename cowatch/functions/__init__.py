"""Column expressions: each function maps columns to a column and runs inside the JVM."""
