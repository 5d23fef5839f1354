"""Column expressions for parsing raw cells. They run in the JVM and return null on invalid input instead of raising."""
