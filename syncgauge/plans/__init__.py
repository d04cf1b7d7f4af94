"""Batch jobs, grouped by domain.

Each job is a function of DataFrames. Its `run_<name>(spark, folder)` entry point runs it on a
folder of Parquet tables, and `sql/<name>.sql` is an independent reference query used by the tests.
"""
