"""Column expressions for parsing and formatting; all of them run in the JVM."""
