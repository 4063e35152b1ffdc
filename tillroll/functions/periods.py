"""Timestamp helpers independent of the session time zone. Fiscal periods always come from the calendar feed."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal. Timezone-aware values are converted to UTC first."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.to_timestamp_ntz(F.lit(timestamp.isoformat()))


def to_utc_ntz(timestamp_col: str) -> Column:
    """Convert a timezone-aware timestamp column to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp_col),
        timestamp_literal(datetime(1970, 1, 1)),
    )


def delivered_before(cutoff: datetime) -> Column:
    return F.col("delivered_at") < timestamp_literal(cutoff)


def hour_start(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour. ``date_trunc`` would convert via the session time zone."""
    return F.to_timestamp_ntz(F.to_date(timestamp_col)) + F.make_dt_interval(
        hours=F.hour(timestamp_col)
    )
