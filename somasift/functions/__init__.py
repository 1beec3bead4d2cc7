"""Column expressions. They use built-in functions only and never leave the JVM."""
