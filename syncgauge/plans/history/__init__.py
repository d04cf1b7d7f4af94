"""Maintenance and analysis of the stored gauge history."""
