"""Column expressions built only from Spark SQL built-ins (JVM side, codegen'd)."""
