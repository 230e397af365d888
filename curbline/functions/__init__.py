"""Column expressions for text, times, streets and CSV content. None of them leaves the JVM."""
