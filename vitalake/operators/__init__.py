"""Table-level transforms built from Spark DataFrame operations."""
