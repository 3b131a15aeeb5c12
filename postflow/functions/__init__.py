"""Column expressions for text, timestamps and JSON. All of them run inside the JVM."""
