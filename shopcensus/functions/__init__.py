"""Column expressions, all made of built-in functions so that they run inside the JVM."""
