"""Column expressions shared by the jobs (built-in Spark functions only)."""
