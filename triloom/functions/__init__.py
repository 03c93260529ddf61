"""Column expressions built from native Spark functions and evaluated entirely in the JVM."""
