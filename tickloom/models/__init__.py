"""Statistical models fitted as Spark jobs. NumPy is used only on batches, blocks or aggregates."""
