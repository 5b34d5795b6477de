"""Column expressions for cleaning, parsing, rounding and scoring. All of them run in the JVM."""
