"""Column expressions. All run inside the JVM and support both batch and streaming queries."""
