"""Column expressions for strings, numbers, timestamps and JSON. All run natively in the JVM."""
