"""Column expressions built from native Spark functions. None of them triggers a job."""
