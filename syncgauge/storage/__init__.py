"""Storage for job results: atomically replaced tables, snapshots and scratch space."""
