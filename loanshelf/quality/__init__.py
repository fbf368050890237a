"""Data quality jobs: schema constraint validation and cross-table consistency checks."""
