"""Column functions built from Spark SQL built-ins (no Python per row)."""
