"""Column expressions shared by the reports, change jobs and data quality checks."""
