"""Cleaning of trip records: geofence, districts, distance and calendar parts.

Every step is a projection or a filter, so cleaning is a single narrow stage:
no shuffle, the fence reaches the Parquet scan as pushed filters, and the
reports that read only a few derived columns prune the rest of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.calendar import calendar_parts
from taxilens.functions.geo import great_circle_km, in_box, is_missing, quadrant
from taxilens.schema import CLEAN_COLUMNS, NYC, TRIP_COLUMNS, BoundingBox

# Outcomes of cleaning, in the order they are tested.
AUDIT_OUTCOMES = ("null_coordinate", "outside_fence", "zero_distance", "kept")


def fence_condition(box: BoundingBox = NYC):
    """Both trip ends inside the box (null and NaN coordinates fail)."""
    return in_box("pickup_longitude", "pickup_latitude", box) & in_box(
        "dropoff_longitude", "dropoff_latitude", box
    )


def geofence(trips: DataFrame, box: BoundingBox = NYC) -> DataFrame:
    """Keep trips whose pickup and dropoff both lie inside the box, rows unchanged."""
    return trips.where(fence_condition(box))


def with_districts(trips: DataFrame, box: BoundingBox = NYC) -> DataFrame:
    """Add district_start and district_end, the quadrants of the two trip ends."""
    return trips.withColumns(
        {
            "district_start": quadrant("pickup_longitude", "pickup_latitude", box),
            "district_end": quadrant("dropoff_longitude", "dropoff_latitude", box),
        }
    )


def trip_km(scale: int | None = 3):
    """Distance between pickup and dropoff, rounded to ``scale`` decimals (None: unrounded)."""
    return great_circle_km(
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", scale
    )


def with_distance(trips: DataFrame, scale: int | None = 3) -> DataFrame:
    """Add distance_km, great-circle kilometres rounded half-even to ``scale`` decimals."""
    return trips.withColumn("distance_km", trip_km(scale))


def with_calendar(trips: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Add day, month, hour, day_of_year and day_of_week of the pickup time."""
    return trips.withColumns(calendar_parts(ts))


def clean_trips(trips: DataFrame, box: BoundingBox = NYC) -> DataFrame:
    """Fence, tag districts, add rounded distance and calendar parts, drop zero distances.

    Every copy of a repeated row is kept; the trip columns pass unchanged.
    """
    fenced = geofence(trips, box)
    enriched = with_calendar(with_distance(with_districts(fenced, box)))
    return enriched.where(F.col("distance_km") > 0).select(*CLEAN_COLUMNS)


def cleaning_outcome(box: BoundingBox = NYC):
    """The first cleaning rule that drops a row, or 'kept'."""
    coords = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    missing = is_missing(coords[0])
    for c in coords[1:]:
        missing = missing | is_missing(c)
    return (
        F.when(missing, F.lit("null_coordinate"))
        .when(~fence_condition(box), F.lit("outside_fence"))
        .when(trip_km(3) == 0, F.lit("zero_distance"))
        .otherwise(F.lit("kept"))
    )


def cleaning_audit(trips: DataFrame, box: BoundingBox = NYC) -> DataFrame:
    """Rows per cleaning outcome; all four outcomes are present, zero counts included.

    One global aggregate of four conditional counts (partial counts per task,
    a single tiny merge), then unpivoted to one row per outcome.
    """
    outcome = cleaning_outcome(box)
    counts = trips.select(outcome.alias("outcome")).agg(
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in AUDIT_OUTCOMES]
    )
    return counts.unpivot([], list(AUDIT_OUTCOMES), "outcome", "rows")



# ---------------------------------------------------------------- DuckDB reference SQL
# Reference answers in DuckDB's dialect over a view ``taxi_trips``, used by the
# tests to check the Spark jobs row for row.


def _district_sql(lon: str, lat: str) -> str:
    return (
        f"CASE WHEN {lon} > -73.9784855::DOUBLE AND {lat} > 40.729003::DOUBLE THEN 1 "
        f"WHEN {lat} > 40.729003::DOUBLE THEN 2 "
        f"WHEN {lon} > -73.9784855::DOUBLE THEN 3 ELSE 4 END"
    )


RAW_KM_SQL = """CASE
    WHEN pickup_latitude IS NULL OR pickup_longitude IS NULL OR dropoff_latitude IS NULL OR dropoff_longitude IS NULL
      OR isnan(pickup_latitude) OR isnan(pickup_longitude) OR isnan(dropoff_latitude) OR isnan(dropoff_longitude) THEN NULL
    WHEN pickup_latitude = dropoff_latitude AND pickup_longitude = dropoff_longitude THEN 0.0::DOUBLE
    ELSE 111.18957696::DOUBLE * degrees(acos(least(1.0::DOUBLE, greatest(-1.0::DOUBLE,
        sin(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * cos(radians(pickup_longitude - dropoff_longitude))))))
END"""

CALENDAR_SQL = """CAST(day(pickup_datetime) AS INTEGER) AS day,
    CAST(month(pickup_datetime) AS INTEGER) AS month,
    CAST(hour(pickup_datetime) AS INTEGER) AS hour,
    CAST(dayofyear(pickup_datetime) AS INTEGER) AS day_of_year,
    CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week"""

FENCE_SQL = """pickup_latitude BETWEEN 40.542743::DOUBLE AND 40.915263::DOUBLE
  AND dropoff_latitude BETWEEN 40.542743::DOUBLE AND 40.915263::DOUBLE
  AND pickup_longitude BETWEEN -74.255536::DOUBLE AND -73.701435::DOUBLE
  AND dropoff_longitude BETWEEN -74.255536::DOUBLE AND -73.701435::DOUBLE
  AND NOT (isnan(pickup_latitude) OR isnan(pickup_longitude) OR isnan(dropoff_latitude) OR isnan(dropoff_longitude))"""

TRIP_COLUMNS_SQL = ", ".join(TRIP_COLUMNS)

# Geofenced trips, unchanged.
GEOFENCE_SQL = f"SELECT {TRIP_COLUMNS_SQL} FROM taxi_trips WHERE {FENCE_SQL}"

# Fenced trips with districts, rounded distance and calendar parts (zero distances kept).
FENCED_FEATURES_SQL = f"""SELECT {TRIP_COLUMNS_SQL},
    {_district_sql('pickup_longitude', 'pickup_latitude')} AS district_start,
    {_district_sql('dropoff_longitude', 'dropoff_latitude')} AS district_end,
    round_even({RAW_KM_SQL}, 3) AS distance_km,
    {CALENDAR_SQL}
FROM taxi_trips
WHERE {FENCE_SQL}"""

# The clean trips.
CLEAN_TRIPS_SQL = f"SELECT * FROM ({FENCED_FEATURES_SQL}) WHERE distance_km > 0"

DISTRICT_TAGS_SQL = f"SELECT id, district_start, district_end FROM ({FENCED_FEATURES_SQL})"

TRIP_DISTANCE_SQL = f"SELECT id, distance_km FROM ({FENCED_FEATURES_SQL})"

CALENDAR_FEATURES_SQL = f"SELECT id, {CALENDAR_SQL} FROM taxi_trips"

# Rows per cleaning outcome, all four outcomes present.
CLEANING_AUDIT_SQL = f"""WITH judged AS (
    SELECT CASE
        WHEN pickup_latitude IS NULL OR pickup_longitude IS NULL OR dropoff_latitude IS NULL OR dropoff_longitude IS NULL
          OR isnan(pickup_latitude) OR isnan(pickup_longitude) OR isnan(dropoff_latitude) OR isnan(dropoff_longitude)
          THEN 'null_coordinate'
        WHEN NOT ({FENCE_SQL}) THEN 'outside_fence'
        WHEN round_even({RAW_KM_SQL}, 3) = 0 THEN 'zero_distance'
        ELSE 'kept' END AS outcome
    FROM taxi_trips
)
SELECT o.outcome, count(j.outcome) AS rows
FROM (VALUES ('null_coordinate'), ('outside_fence'), ('zero_distance'), ('kept')) o(outcome)
LEFT JOIN judged j ON j.outcome = o.outcome
GROUP BY o.outcome"""


def with_clean_sql(body: str) -> str:
    """DuckDB SQL ``body`` over a ``clean`` relation of clean trips."""
    return f"WITH clean AS ({CLEAN_TRIPS_SQL}) {body}"
