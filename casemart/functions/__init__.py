"""Column expressions. Each function takes and returns Spark columns without triggering a job."""
