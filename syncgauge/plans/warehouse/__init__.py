"""Stored tables derived from the source: attempt facts, a copy of the jobs, and backfills."""
