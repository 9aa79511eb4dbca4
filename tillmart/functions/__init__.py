"""Column expressions for parsing, string cleaning, calendar periods and aggregates. All run in the JVM."""
