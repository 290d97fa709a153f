"""Small trip tables built inside the tests; every trip here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from taxilens.schema import TRIP_SCHEMA

T0 = dt.datetime(2025, 1, 6, 18, 5, 0)


def trip(
    pickup=(-73.99, 40.75),
    dropoff=(-73.95, 40.78),
    when=T0,
    id="t",
    vendor=1,
    passengers=1,
    duration=600,
    flag="N",
):
    return (
        id,
        vendor,
        when,
        None if when is None else when + dt.timedelta(seconds=duration or 0),
        passengers,
        pickup[0],
        pickup[1],
        dropoff[0],
        dropoff[1],
        flag,
        duration,
    )


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)
