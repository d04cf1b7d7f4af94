"""Data quality checks for the source tables and stored snapshots."""
