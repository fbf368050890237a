"""Spark reports, batch updates, data quality checks and streaming jobs for a lending library."""
