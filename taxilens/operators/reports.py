"""Demand reports over clean trips.

The eight menu reports of the trip export and their companions. All group
counts are partial + final hash aggregates: each task pre-aggregates before
the shuffle, so a hot key (the airport taxi rank holds about a tenth of all
trips) costs one row per task, and the group key spaces are small
(districts x hours x vendors x days).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.calendar import pickup_date, second_of_day
from taxilens.functions.geo import quadrant
from taxilens.operators.cleaning import with_clean_sql
from taxilens.schema import NYC, BoundingBox


def _counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))


def daily_district_counts(clean: DataFrame) -> DataFrame:
    """Trips per day of month and start district, ordered by both (nulls first)."""
    return _counts(clean, "day", "district_start").orderBy(
        F.asc_nulls_first("day"), F.asc_nulls_first("district_start")
    )


def district_avg_duration(clean: DataFrame) -> DataFrame:
    """Mean trip duration in seconds per start district."""
    return clean.groupBy("district_start").agg(
        F.avg("trip_duration").alias("avg_duration_s")
    )


def district_avg_distance(clean: DataFrame) -> DataFrame:
    """Mean distance per start district: over whole kilometres, and exactly.

    avg_whole_km truncates each distance toward zero before averaging (the
    whole-kilometre integer mean); avg_km is the plain mean.
    """
    return clean.groupBy("district_start").agg(
        F.avg(F.col("distance_km").cast("long")).alias("avg_whole_km"),
        F.avg("distance_km").alias("avg_km"),
    )


def _top_district(means: DataFrame, column: str, k: int = 1) -> DataFrame:
    # Null means rank last, ties go to the lowest district number.
    return (
        means.orderBy(F.desc_nulls_last(column), F.asc("district_start"))
        .limit(k)
        .select("district_start")
    )


def top_district_by_duration(clean: DataFrame, k: int = 1) -> DataFrame:
    """The start district(s) with the longest mean trip duration."""
    return _top_district(district_avg_duration(clean), "avg_duration_s", k)


def top_district_by_distance(clean: DataFrame, k: int = 1, exact: bool = False) -> DataFrame:
    """The start district(s) with the longest mean distance (whole-km mean unless ``exact``)."""
    return _top_district(
        district_avg_distance(clean), "avg_km" if exact else "avg_whole_km", k
    )


def long_group_trips(
    clean: DataFrame,
    min_km: float = 1.0,
    min_seconds: int = 600,
    min_passengers: int = 3,
    distance_col: str = "distance_km",
) -> DataFrame:
    """Trips of at least ``min_km``, ``min_seconds`` and ``min_passengers``; nulls fail."""
    return clean.where(
        (F.col(distance_col) >= min_km)
        & (F.col("trip_duration") >= min_seconds)
        & (F.col("passenger_count") >= min_passengers)
    )


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Trips per hour of day, every hour present (null hour is its own group)."""
    return _counts(trips, "hour")


def point_district(lon: float, lat: float, box: BoundingBox = NYC):
    """District of a literal point, constant-folded by the optimizer."""
    return quadrant(F.lit(lon).cast("double"), F.lit(lat).cast("double"), box)


def trips_at(clean: DataFrame, lon: float, lat: float, hour: int, box: BoundingBox = NYC) -> DataFrame:
    """Clean trips starting in the district of a point during an hour of day, any date."""
    return clean.where(
        (F.col("district_start") == point_district(lon, lat, box)) & (F.col("hour") == F.lit(hour))
    )


def count_at(clean: DataFrame, lon: float, lat: float, hour: int, box: BoundingBox = NYC) -> DataFrame:
    """Number of ``trips_at`` rows: always one row, 0 when nothing matches."""
    return trips_at(clean, lon, lat, hour, box).agg(F.count(F.lit(1)).alias("trips"))


def vendor_day_hour_counts(trips: DataFrame) -> DataFrame:
    """Trips per day of year, vendor and hour of day (null keys are groups too)."""
    return _counts(trips, "day_of_year", "vendor_id", "hour")


def vendor_hour_counts(trips: DataFrame) -> DataFrame:
    """Trips per hour of day and vendor."""
    return _counts(trips, "hour", "vendor_id")


def weekend_hourly_counts(clean: DataFrame, days: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Trips per hour on Sundays (1) and Saturdays (7), ordered by weekday then hour."""
    return (
        _counts(clean.where(F.col("day_of_week").isin(*days)), "day_of_week", "hour")
        .orderBy(F.asc_nulls_first("day_of_week"), F.asc_nulls_first("hour"))
    )


def peak_hours(counts: DataFrame) -> DataFrame:
    """Busiest hour per (vendor_id, day_of_year) of a vendor/day/hour count table.

    Ties go to the earliest hour; rows with a null vendor, day or hour are
    left out. The window is partitioned by (vendor, day), and Spark plans the
    top-1 as a WindowGroupLimit, which keeps one row per group before the sort.
    """
    keyed = counts.where(
        F.col("vendor_id").isNotNull() & F.col("day_of_year").isNotNull() & F.col("hour").isNotNull()
    )
    w = Window.partitionBy("vendor_id", "day_of_year").orderBy(F.desc("trips"), F.asc("hour"))
    return (
        keyed.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("vendor_id", "day_of_year", "hour", "trips")
    )


def vendor_peak_hours(clean: DataFrame, days: tuple[int, int] | None = (1, 7)) -> DataFrame:
    """Busiest pickup hour and its count per vendor and day of year.

    ``days`` is an inclusive day-of-year range (``None``: every day). The
    range filter is applied before counting, so it reaches the scan.
    """
    rows = clean
    if days is not None:
        rows = rows.where(F.col("day_of_year").between(days[0], days[1]))
    return peak_hours(vendor_day_hour_counts(rows))


def window_counts(clean: DataFrame, duration: str = "1 day") -> DataFrame:
    """Trips per tumbling window of pickup time, windows starting at wall-clock midnight."""
    return (
        clean.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.window("pickup_datetime", duration).alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "trips",
        )
    )


def time_of_day_counts(clean: DataFrame, seconds: int = 3600) -> DataFrame:
    """Trips per window of the time of day, all dates folded together.

    Window bounds are seconds since midnight, so results depend neither on
    the date of the run nor on the session time zone.
    """
    start = (F.floor(second_of_day("pickup_datetime") / seconds) * seconds).cast("int")
    return (
        clean.where(F.col("pickup_datetime").isNotNull())
        .groupBy(start.alias("start_second"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("start_second", (F.col("start_second") + seconds).alias("end_second"), "trips")
    )


def district_hour_counts(clean: DataFrame) -> DataFrame:
    """Trips per start district and hour: the answer to every point-and-hour lookup."""
    return _counts(clean, "district_start", "hour")


def origin_destination_counts(clean: DataFrame) -> DataFrame:
    """Trips per pair of start and end district."""
    return _counts(clean, "district_start", "district_end")


def date_district_counts(clean: DataFrame) -> DataFrame:
    """Trips per calendar date and start district, months and years kept apart."""
    return _counts(clean.withColumn("pickup_date", pickup_date()), "pickup_date", "district_start")


def top_pickup_points(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` exact pickup points where most trips start, with their rank.

    Counting is a partial + final aggregate on the exact point, so the hot
    taxi rank collapses to one row per task before the shuffle; the top-k is
    a TakeOrderedAndProject that keeps k rows per task.
    """
    counts = _counts(clean, "pickup_longitude", "pickup_latitude")
    top = counts.orderBy(
        F.desc("trips"), F.asc("pickup_longitude"), F.asc("pickup_latitude")
    ).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("trips"), F.asc("pickup_longitude"), F.asc("pickup_latitude"))
    return top.select(
        F.row_number().over(w).alias("rank"), "pickup_longitude", "pickup_latitude", "trips"
    )



def district_summary(clean: DataFrame) -> DataFrame:
    """Menu report 2 in one aggregate pass: per start district the mean duration, the
    whole-km and exact mean distance, and flags for the leading districts.

    Ties go to the lowest district number and a null mean ranks last, as in the
    single-measure leaders; the flag windows see at most one row per district.
    """
    means = clean.groupBy("district_start").agg(
        F.avg("trip_duration").alias("avg_duration_s"),
        F.avg(F.col("distance_km").cast("long")).alias("avg_whole_km"),
        F.avg("distance_km").alias("avg_km"),
        F.count(F.lit(1)).alias("trips"),
    )
    by_duration = Window.orderBy(F.desc_nulls_last("avg_duration_s"), "district_start")
    by_distance = Window.orderBy(F.desc_nulls_last("avg_whole_km"), "district_start")
    return means.withColumns(
        {
            "top_by_duration": F.row_number().over(by_duration) == 1,
            "top_by_distance": F.row_number().over(by_distance) == 1,
        }
    )


# Speed above which a clean trip is implausible for a city taxi, in km/h.
MAX_PLAUSIBLE_KMH = 100.0


def implausible_speed_trips(clean: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH) -> DataFrame:
    """Clean trips whose meter duration cannot match their distance.

    A trip is flagged when its duration is missing, zero or negative
    ('no_duration'), or when distance over duration implies a mean speed
    above ``max_kmh`` ('too_fast'). Returns the trip id, distance, duration,
    implied speed (null without a positive duration) and the reason.
    """
    kmh = F.when(F.col("trip_duration") > 0, F.col("distance_km") * 3600.0 / F.col("trip_duration"))
    reason = (
        F.when(F.col("trip_duration").isNull() | (F.col("trip_duration") <= 0), F.lit("no_duration"))
        .when(kmh > max_kmh, F.lit("too_fast"))
    )
    return (
        clean.select("id", "pickup_datetime", "distance_km", "trip_duration", kmh.alias("speed_kmh"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )



# Durations counted in the speed profile, in seconds: one minute to three hours.
SPEED_MIN_SECONDS = 60
SPEED_MAX_SECONDS = 10_800


def hourly_speed_profile(clean: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH) -> DataFrame:
    """Mean trip speed per start district and hour of day: a traffic profile.

    Only trips with a duration of one minute to three hours and an implied
    speed of at most ``max_kmh`` count. ``mean_kmh`` is total distance over
    total time (so long trips weigh more than a mean of ratios would give
    them), ``trips`` the number of trips counted. One partial + final
    aggregate on at most 4 x 24 keys plus null hours.
    """
    d = F.col("trip_duration")
    kept = clean.where(
        d.between(SPEED_MIN_SECONDS, SPEED_MAX_SECONDS)
        & (F.try_divide(F.col("distance_km") * 3600.0, d) <= max_kmh)
    )
    return kept.groupBy("district_start", "hour").agg(
        (F.sum("distance_km") * 3600.0 / F.sum(d)).alias("mean_kmh"),
        F.count(F.lit(1)).alias("trips"),
    )


# Longest time a trip is under way; longer ones are meters left running.
MAX_TRIP_HOURS = 10


def peak_trips_under_way(clean: DataFrame) -> DataFrame:
    """Greatest number of trips under way at one moment of each date, and when it is first reached.

    A trip is under way from pickup until just before dropoff. Repeated and
    corrected rows of one id are first merged to stretches that do not overlap,
    so an id never counts twice. Each stretch is cut at midnight and becomes one
    start and one end; these are summed per moment in every task before the
    shuffle, and a running sum within each date gives the number under way. A date
    has a bounded number of moments, whatever the number of trips.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    rows = clean.where((end > start) & (end <= start + F.expr(f"INTERVAL {MAX_TRIP_HOURS} HOURS"))).select("id", start.alias("start"), end.alias("end"))
    by_start = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (
        rows.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    last_date = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    days = stretches.select("start", "end", F.explode(F.sequence(F.to_date("start"), last_date)).alias("trip_date"))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    next_midnight = F.date_add("trip_date", 1).cast("timestamp_ntz")
    changes = F.array(
        F.struct(F.greatest("start", midnight).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.least("end", next_midnight).alias("moment"), F.lit(-1).alias("change")),
    )
    moments = days.select("trip_date", F.inline(changes)).groupBy("trip_date", "moment").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("trip_date").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    under_way = moments.withColumn("trips", F.sum("change").over(in_order))
    return under_way.groupBy("trip_date").agg(
        F.max("trips").alias("trips"), F.min_by("moment", F.struct(-F.col("trips"), "moment")).alias("peak_start")
    )


# ---------------------------------------------------------------- DuckDB reference SQL

DAILY_DISTRICT_COUNTS_SQL = with_clean_sql(
    "SELECT day, district_start, count(*) AS trips FROM clean GROUP BY ALL "
    "ORDER BY day NULLS FIRST, district_start NULLS FIRST"
)
DISTRICT_AVG_DURATION_SQL = with_clean_sql(
    "SELECT district_start, avg(trip_duration) AS avg_duration_s FROM clean GROUP BY ALL"
)
TOP_DISTRICT_BY_DURATION_SQL = with_clean_sql(
    "SELECT district_start FROM clean GROUP BY district_start "
    "ORDER BY avg(trip_duration) DESC NULLS LAST, district_start LIMIT 1"
)
DISTRICT_AVG_DISTANCE_SQL = with_clean_sql(
    "SELECT district_start, avg(trunc(distance_km)) AS avg_whole_km, avg(distance_km) AS avg_km "
    "FROM clean GROUP BY ALL"
)
TOP_DISTRICT_BY_DISTANCE_SQL = with_clean_sql(
    "SELECT district_start FROM clean GROUP BY district_start "
    "ORDER BY avg(trunc(distance_km)) DESC NULLS LAST, district_start LIMIT 1"
)
LONG_GROUP_TRIPS_SQL = with_clean_sql(
    "SELECT distance_km, trip_duration, passenger_count FROM clean "
    "WHERE distance_km >= 1 AND trip_duration >= 600 AND passenger_count > 2"
)
HOURLY_COUNTS_SQL = with_clean_sql("SELECT hour, count(*) AS trips FROM clean GROUP BY ALL")
POINT_HOUR_TRIPS_SQL = with_clean_sql("SELECT * FROM clean WHERE district_start = 2 AND hour = 18")
POINT_HOUR_COUNT_SQL = with_clean_sql(
    "SELECT count(*) AS trips FROM clean WHERE district_start = 2 AND hour = 18"
)
VENDOR_DAY_HOUR_COUNTS_SQL = with_clean_sql(
    "SELECT day_of_year, vendor_id, hour, count(*) AS trips FROM clean GROUP BY ALL"
)
VENDOR_HOUR_COUNTS_SQL = with_clean_sql(
    "SELECT hour, vendor_id, count(*) AS trips FROM clean GROUP BY ALL"
)
WEEKEND_HOURLY_COUNTS_SQL = with_clean_sql(
    "SELECT day_of_week, hour, count(*) AS trips FROM clean WHERE day_of_week IN (1, 7) "
    "GROUP BY ALL ORDER BY day_of_week, hour NULLS FIRST"
)
_PEAKS_SQL = (
    "SELECT vendor_id, day_of_year, hour, count(*) AS trips FROM clean "
    "WHERE vendor_id IS NOT NULL AND day_of_year IS NOT NULL AND hour IS NOT NULL {range} "
    "GROUP BY vendor_id, day_of_year, hour QUALIFY row_number() OVER (PARTITION BY vendor_id, day_of_year "
    "ORDER BY count(*) DESC, hour) = 1"
)
VENDOR_PEAK_HOURS_SQL = with_clean_sql(_PEAKS_SQL.format(range="AND day_of_year BETWEEN 1 AND 7"))
VENDOR_DAILY_PEAKS_SQL = with_clean_sql(_PEAKS_SQL.format(range=""))
DAILY_WINDOW_COUNTS_SQL = with_clean_sql(
    "SELECT date_trunc('day', pickup_datetime) AS window_start, "
    "date_trunc('day', pickup_datetime) + INTERVAL 1 DAY AS window_end, count(*) AS trips "
    "FROM clean WHERE pickup_datetime IS NOT NULL GROUP BY ALL"
)
TIME_OF_DAY_COUNTS_SQL = with_clean_sql(
    "SELECT hour * 3600 AS start_second, (hour + 1) * 3600 AS end_second, count(*) AS trips "
    "FROM clean WHERE pickup_datetime IS NOT NULL GROUP BY ALL"
)
DISTRICT_HOUR_COUNTS_SQL = with_clean_sql(
    "SELECT district_start, hour, count(*) AS trips FROM clean GROUP BY ALL"
)
ORIGIN_DESTINATION_COUNTS_SQL = with_clean_sql(
    "SELECT district_start, district_end, count(*) AS trips FROM clean GROUP BY ALL"
)
DATE_DISTRICT_COUNTS_SQL = with_clean_sql(
    "SELECT CAST(pickup_datetime AS DATE) AS pickup_date, district_start, count(*) AS trips "
    "FROM clean GROUP BY ALL"
)
TOP_PICKUP_POINTS_SQL = with_clean_sql(
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_longitude, pickup_latitude) AS INTEGER) AS rank, "
    "pickup_longitude, pickup_latitude, count(*) AS trips FROM clean "
    "GROUP BY pickup_longitude, pickup_latitude "
    "ORDER BY trips DESC, pickup_longitude, pickup_latitude LIMIT 10"
)
IMPLAUSIBLE_SPEED_TRIPS_SQL = with_clean_sql(
    "SELECT id, pickup_datetime, distance_km, trip_duration, "
    "CASE WHEN trip_duration > 0 THEN distance_km * 3600.0 / trip_duration END AS speed_kmh, "
    "CASE WHEN trip_duration IS NULL OR trip_duration <= 0 THEN 'no_duration' "
    "WHEN distance_km * 3600.0 / trip_duration > 100.0 THEN 'too_fast' END AS reason "
    "FROM clean WHERE trip_duration IS NULL OR trip_duration <= 0 OR distance_km * 3600.0 / trip_duration > 100.0"
)
DISTRICT_TRIP_SUMMARY_SQL = with_clean_sql(
    "SELECT district_start, avg_duration_s, avg_whole_km, avg_km, trips, "
    "row_number() OVER (ORDER BY avg_duration_s DESC NULLS LAST, district_start) = 1 AS top_by_duration, "
    "row_number() OVER (ORDER BY avg_whole_km DESC NULLS LAST, district_start) = 1 AS top_by_distance "
    "FROM (SELECT district_start, avg(trip_duration) AS avg_duration_s, avg(trunc(distance_km)) AS avg_whole_km, "
    "avg(distance_km) AS avg_km, count(*) AS trips FROM clean GROUP BY district_start)"
)
HOURLY_SPEED_PROFILE_SQL = with_clean_sql(
    "SELECT district_start, hour, sum(distance_km) * 3600.0 / sum(trip_duration) AS mean_kmh, count(*) AS trips "
    "FROM clean WHERE trip_duration BETWEEN 60 AND 10800 AND distance_km * 3600.0 / trip_duration <= 100.0 "
    "GROUP BY district_start, hour"
)
