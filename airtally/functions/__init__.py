"""Column expressions for log timestamps, amounts and strings. All of them run inside the JVM."""
