"""Trips that could have shared a taxi: close in time, pickup place and dropoff place.

Comparing all trips with their neighbours would pair up everybody at a busy taxi rank. Instead, time and
places are cut into cells so small that any two trips in one cell could share. A cell with two trip ids
settles all its trips at once, however many there are. Only a trip whose id is alone in its cell looks around, and of
those there are few wherever trips are dense, since each has a cell to itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.geo import great_circle_km
from taxilens.operators.cleaning import RAW_KM_SQL, with_clean_sql
from taxilens.schema import KM_PER_DEGREE, NYC, BoundingBox
from taxilens.session import run_folder

#: Sides of a small cell and of a wide one, as parts of the greatest distance between two partners.
SMALL, WIDE = 0.7, 4.0
PLACES = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


def wall_clock_minutes(t: Column) -> Column:
    """Whole minutes from 1970 to a wall-clock time, without regard to any time zone."""
    return F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")) * 1440 + F.hour(t) * 60 + F.minute(t)


def could_share(a: str, b: str, minutes: int, km: float) -> Column:
    """Whether the trips under aliases ``a`` and ``b`` have different ids and are near in time and at both ends."""
    col = lambda side, name: F.col(f"{side}.{name}")
    apart = F.expr(f"INTERVAL {minutes} MINUTES")
    near = lambda end: great_circle_km(*(col(side, f"{end}_{axis}") for side in (a, b) for axis in ("latitude", "longitude")), 3) <= km
    times = col(a, "pickup_datetime"), col(b, "pickup_datetime")
    return (col(a, "id") != col(b, "id")) & times[0].between(times[1] - apart, times[1] + apart) & near("pickup") & near("dropoff")


def shareable_trips(clean: DataFrame, minutes: int = 10, km: float = 1.0, box: BoundingBox = NYC) -> DataFrame:
    """Clean trips per start district and hour, and how many of them could have shared a taxi.

    Two trips with different ids could share if they start at most ``minutes`` apart, and their pickups and
    their dropoffs lie at most ``km`` apart. Every copy of a repeated row counts; trips without a
    pickup time are counted but can't share. Returns district_start, hour, trips and shareable.
    """
    spark = clean.sparkSession
    folder = run_folder(spark, "shareable_trips")
    trips = clean.select("id", "pickup_datetime", *PLACES, "district_start", "hour")
    timed = trips.where("pickup_datetime is not null")
    # Degrees to a kilometre where meridians lie widest apart in the box, and closest together.
    latitudes = [math.radians(x) for x in (box.min_latitude, box.max_latitude)]
    widest = 1.0 if latitudes[0] * latitudes[1] < 0 else max(map(math.cos, latitudes))
    closest = min(map(math.cos, latitudes))
    small = {p: SMALL * km / KM_PER_DEGREE / (1 if "latitude" in p else widest) for p in PLACES}
    reach = {p: 1.01 * km / KM_PER_DEGREE / (1 if "latitude" in p else closest) for p in PLACES}
    cell = lambda value, width: F.floor(value / width)

    cells = [cell(wall_clock_minutes(F.col("pickup_datetime")), minutes).alias("c0"), *(cell(F.col(p), small[p]).alias(f"c{i}") for i, p in enumerate(PLACES, 1))]
    names = [f"c{i}" for i in range(5)]
    number = F.xxhash64("id")  # a hash of the id takes part in fast aggregation, the text doesn't
    alone = timed.select(*cells, number.alias("number")).groupBy(*names).agg(F.min("number").alias("low"), F.max("number").alias("high")).where("low = high").select(*names)
    lone = timed.select("*", *cells).join(alone, names, "left_semi").groupBy(*trips.columns).agg(F.count("*").alias("copies"))
    lone.select(F.monotonically_increasing_id().alias("row"), "*").write.parquet(f"{folder}/lone")
    lone = spark.read.parquet(f"{folder}/lone")

    # A lone trip asks every wide cell that a partner may lie in; any trip lies in one.
    around = lambda t: wall_clock_minutes(F.col("pickup_datetime") + F.expr(f"INTERVAL {t} MINUTES"))
    spans = [F.sequence(cell(around(-minutes), WIDE * minutes), cell(around(minutes), WIDE * minutes))]
    spans += [F.sequence(cell(F.col(p) - reach[p], WIDE * reach[p]), cell(F.col(p) + reach[p], WIDE * reach[p])) for p in PLACES]
    asking = lone
    for name, span in zip(names, spans):
        asking = asking.withColumn(name, F.explode(span))
    wide = [cell(wall_clock_minutes(F.col("pickup_datetime")), WIDE * minutes).alias("c0"), *(cell(F.col(p), WIDE * reach[p]).alias(f"c{i}") for i, p in enumerate(PLACES, 1))]
    others = timed.select("id", "pickup_datetime", *PLACES, *wide)
    same_cell = [F.col(f"a.{n}") == F.col(f"b.{n}") for n in names]
    met = asking.alias("a").join(others.alias("b"), [*same_cell, could_share("a", "b", minutes, km)]).select("a.row").distinct()
    left_alone = lone.join(met, "row", "left_anti")

    counted = trips.select("district_start", "hour", F.lit(1).alias("trips"), F.col("pickup_datetime").isNotNull().cast("int").alias("shareable"))
    taken_off = left_alone.select("district_start", "hour", F.lit(0).alias("trips"), -F.col("copies"))
    return counted.unionAll(taken_off).groupBy("district_start", "hour").agg(F.sum("trips").alias("trips"), F.sum("shareable").alias("shareable"))


# ---------------------------------------------------------------- DuckDB reference SQL


def _km_sql(end: str) -> str:
    """Distance between the ``end`` points of trips a and b."""
    sql = RAW_KM_SQL.replace("pickup_l", "a.@_l").replace("dropoff_l", "b.@_l").replace("@", end)
    return f"round_even({sql}, 3)"


# Every trip compared with all others that start within ten minutes.
SHAREABLE_TRIPS_SQL = with_clean_sql(
    f""", numbered AS (SELECT *, row_number() OVER () AS row FROM clean),
met AS (
    SELECT DISTINCT a.row FROM numbered a JOIN numbered b
    ON b.pickup_datetime BETWEEN a.pickup_datetime - INTERVAL 600 SECONDS AND a.pickup_datetime + INTERVAL 600 SECONDS
    WHERE a.id <> b.id AND {_km_sql('pickup')} <= 1 AND {_km_sql('dropoff')} <= 1
)
SELECT district_start, hour, count(*) AS trips, count(met.row) AS shareable
FROM numbered LEFT JOIN met USING (row) GROUP BY ALL"""
)
