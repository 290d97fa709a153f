"""Calendar parts of a wall-clock timestamp.

Trip times are TIMESTAMP_NTZ, so these parts never depend on the session
time zone or on daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """day, month, hour, day_of_year and day_of_week (1 Sunday to 7 Saturday)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "hour": F.hour(ts),
        "day_of_year": F.dayofyear(ts),
        "day_of_week": F.dayofweek(ts),
    }


def pickup_date(ts: str | Column = "pickup_datetime") -> Column:
    """Wall-clock calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def second_of_day(ts: str | Column) -> Column:
    """Seconds since midnight of a wall-clock timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts)).cast("int")



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_instant(ts: str | Column) -> Column:
    """The TIMESTAMP instant whose UTC reading is the given wall-clock time.

    Event-time operators (watermarks) need TIMESTAMP; mapping the wall clock
    to the instant with the same UTC reading keeps hour and day windows on
    wall-clock boundaries whatever the session time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts))


def instant_wall_clock(ts: str | Column) -> Column:
    """Inverse of ``wall_clock_instant``: the UTC reading of an instant, without time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
