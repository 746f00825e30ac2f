"""Column expressions for text, dates and coordinates. All of them run inside the JVM."""
