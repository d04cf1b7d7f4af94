"""Default reporting period for the `run_*` entry points.

Job results never depend on the wall clock, so reruns are deterministic. The CLI shifts the period
to the present. All times are UTC.
"""

from datetime import datetime, time

PERIOD_START = datetime(2024, 1, 1)

# Time at which the source tables were exported.
AS_OF = datetime(2024, 1, 31)

# Train/test cutoff: models are trained on jobs created before this time and evaluated on the rest.
TRAINING_END = datetime(2024, 1, 24)

# End of the change feed that follows the export.
FEED_END = datetime(2024, 2, 5)


def shift_to_recent_period(timestamp: datetime, now: datetime) -> datetime:
    """Shift `timestamp` by the offset that moves `AS_OF` to the last midnight before `now`."""
    return datetime.combine(now, time()) - (AS_OF - timestamp)
