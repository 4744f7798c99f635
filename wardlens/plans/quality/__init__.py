"""Data profiling and data quality checks for the source tables."""
