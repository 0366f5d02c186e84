"""Column expressions for money, dates, labels and string parsing. All run natively in the JVM."""
