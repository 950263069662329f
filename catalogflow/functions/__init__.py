"""Column expressions: each builds a Spark ``Column`` that runs in the JVM."""
