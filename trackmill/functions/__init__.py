"""Column expressions built from native Spark functions, and NumPy kernels that run on executors."""
