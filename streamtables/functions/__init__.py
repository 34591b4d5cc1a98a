"""Column expressions used inside the operators; all JVM-side built-ins."""
