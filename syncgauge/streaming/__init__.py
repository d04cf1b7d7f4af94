"""Structured Streaming jobs that maintain tables incrementally.

None of these jobs may drop late data, so a watermark could never evict their state. Instead of
the state store they use stored tables, where state can be queried and a micro-batch rewrites
only the affected partitions. Every update is idempotent, so together with the stream's
checkpoint a restart neither loses nor duplicates data.
"""
