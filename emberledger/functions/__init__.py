"""Column expressions that clean and convert report fields. All are built-in Spark expressions."""
