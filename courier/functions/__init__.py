"""Column expressions used by the operators; all but subject decoding run in the JVM."""
