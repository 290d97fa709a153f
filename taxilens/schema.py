"""Trip record schemas and the city bounding box."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 11 trip fields, in the order of the trip export and of a feed line.
TRIP_COLUMNS = (
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "store_and_fwd_flag",
    "trip_duration",
)

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("trip_duration", T.IntegerType()),
    ]
)

# Columns that cleaning adds to a trip, in output order.
DERIVED_COLUMNS = (
    "district_start",
    "district_end",
    "distance_km",
    "day",
    "month",
    "hour",
    "day_of_year",
    "day_of_week",
)

CLEAN_COLUMNS = TRIP_COLUMNS + DERIVED_COLUMNS

FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class BoundingBox:
    """An inclusive latitude / longitude box and the midpoint that splits it into districts."""

    min_latitude: float
    max_latitude: float
    min_longitude: float
    max_longitude: float
    mid_longitude: float
    mid_latitude: float


# New York City box and its district midpoint, in degrees.
NYC = BoundingBox(
    min_latitude=40.542743,
    max_latitude=40.915263,
    min_longitude=-74.255536,
    max_longitude=-73.701435,
    mid_longitude=-73.9784855,
    mid_latitude=40.729003,
)

# Kilometres per degree of arc: 60 nautical miles x 1.1515 statute miles x 1.609344 km.
KM_PER_DEGREE = 111.18957696
