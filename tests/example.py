"""A small example dataset with hand-computed gauge values as of 2024-01-31 00:00."""

from tests.tables import at, stats

ACTORS = [("a1", "shop"), ("a2", "lake"), ("a3", ""), ("a4", None)]

CONNECTIONS = [
    ("c1", "Orders", "a1", "a2", "ACTIVE", False),
    ("c2", "", "a3", "a4", "inactive", None),
    ("c3", None, "a9", None, None, False),
    ("c4", "Gone", "a1", "a2", "deprecated", True),
    ("c5", "Idle", "a1", "a2", "", False),
    ("c6", "Tied", "a1", "a2", "active", False),
]

JOBS = [
    (1, "c1", "sync", "sync", "succeeded", at("01-30 10:00"), at("01-30 10:05")),
    # Exactly on the 1h window boundary, on the 24h boundary, and one microsecond outside it.
    (2, "c1", "SYNC", "Sync", "FAILED", at("01-30 22:50"), at("01-30 23:00")),
    (3, "c2", "sync", "sync", "failed", at("01-29 23:00"), at("01-30 00:00")),
    (4, "c2", "sync", "sync", "failed", at("01-29 23:00"), at("01-29 23:59:59.999999")),
    (5, "c3", "sync", "sync", "pending", at("01-30 23:30"), None),
    # Jobs with a deleted connection, a missing connection and a null connection id.
    (6, "c4", "sync", "sync", "cancelled", at("01-30 12:00"), None),
    (7, "c9", "sync", "sync", "running", at("01-01 00:00"), at("01-01 00:10")),
    (8, None, "sync", "sync", "incomplete", at("01-30 01:00"), at("01-30 01:00:30")),
    # Future-dated and not a sync, but still counted.
    (9, "c1", "sync", "reset", "failed", at("01-31 01:00"), at("01-31 02:00")),
    # Tied on finish time.
    (10, "c6", "sync", "sync", "succeeded", at("01-30 08:00"), at("01-30 09:00")),
    (11, "c6", "sync", "sync", "succeeded", at("01-30 08:30"), at("01-30 09:00")),
    (12, "c1", "other", "sync", None, at("01-30 23:40"), at("01-30 23:50")),
    # The newest sync for c1, but it ranks last because its finish time is null.
    (13, "c1", "sync", "sync", "running", at("01-30 23:55"), None),
]

ATTEMPTS = [
    (1, at("01-30 10:00"), at("01-30 10:05"), stats(1, 1, 1, 1)),
    # A deliberately invalid JSON leaf value, which has no effect as this is not the latest attempt.
    (2, at("01-30 22:50"), at("01-30 22:52"), stats('"abc"', 5, 5, 5)),
    (
        2,
        at("01-30 22:58:29.5"),
        at("01-30 23:00"),
        stats(90, '"100"', 12345678901, "null"),
    ),
    (7, at("01-01 00:10"), at("01-01 00:05"), "{}"),
    (10, at("01-30 08:50"), at("01-30 09:00"), stats(10, 10, 10, 10)),
    (11, at("01-30 08:30"), at("01-30 09:00"), stats(11, 11, 11, 11)),
    (11, at("01-30 08:45"), None, stats(12, 12, 12, 12)),
]

EXAMPLE_TABLES = {
    "actors": ACTORS,
    "connections": CONNECTIONS,
    "jobs": JOBS,
    "attempts": ATTEMPTS,
}

# 5 non-deleted connections x 2 series + 5 job gauges + 6 latest syncs x 5 series.
EXAMPLE_SERIES_COUNT = 45
