"""Column expressions used across the jobs; all are Spark built-ins."""
