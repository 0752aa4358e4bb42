"""Column expression helpers that take and return columns and are evaluated in the JVM."""
