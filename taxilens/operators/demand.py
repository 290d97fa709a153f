"""Where and when taxis are wanted: hot spots of pickups, busy periods, unusual hours, and taxis needed at midnight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.operators.cleaning import with_clean_sql
from taxilens.operators.reports import MAX_TRIP_HOURS

#: Cells to a degree, and the part of all pickups (one in so many) that makes a cell busy.
CELLS_PER_DEGREE, BUSY_SHARE = 200, 200
#: A pickup belongs to the same busy period as the one before if it follows within this time.
BUSY_GAP = "30 minutes"


def joined_cells(cells: set[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """For every cell, the first cell of its group; cells that share a side or corner are in one group."""
    group = {}
    for first in sorted(cells):
        reached = [] if first in group else [first]
        while reached:
            x, y = cell = reached.pop()
            if cell in cells and cell not in group:
                group[cell] = first
                reached += [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    return group


def pickup_hot_spots(clean: DataFrame, per_degree: int = CELLS_PER_DEGREE, share: int = BUSY_SHARE) -> DataFrame:
    """Areas of neighbouring cells that each hold at least one in ``share`` of all pickups.

    No more than ``share`` cells can be that busy, whatever the number of trips, so only those
    few reach the driver, which joins neighbours. Returns cell_x and cell_y (the area's first cell), cells, trips, and
    the mean point of its pickups.
    """
    spark = clean.sparkSession
    cell = lambda c: F.floor(per_degree * F.col(c)).cast("int")
    counts = clean.groupBy(cell("pickup_longitude").alias("x"), cell("pickup_latitude").alias("y")).agg(
        F.count("*").alias("trips"), F.sum("pickup_longitude").alias("longitudes"), F.sum("pickup_latitude").alias("latitudes")
    )
    # One row per cell of the city, so one task can hold them all.
    busy = counts.withColumn("all", F.sum("trips").over(Window.partitionBy(F.lit(1)))).where(share * F.col("trips") >= F.col("all")).collect()
    group = joined_cells({(row.x, row.y) for row in busy})
    rows = [(*group[row.x, row.y], row.trips, row.longitudes, row.latitudes) for row in busy]
    found = spark.createDataFrame(rows, "cell_x int, cell_y int, trips long, longitudes double, latitudes double")
    center = lambda c: (F.sum(c) / F.sum("trips"))
    return found.groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("cells"), F.sum("trips").alias("trips"), center("longitudes").alias("center_longitude"), center("latitudes").alias("center_latitude")
    )


def pickups_by_slot(trips: DataFrame, gap: str = BUSY_GAP) -> DataFrame:
    """Each trip id's first and last pickup per exact point and slot of time, as long as ``gap``.

    Works on a table and on a stream alike, where this is the state: a row per id, spread over all tasks however busy
    its point is. Trips without id or pickup time are left out.
    """
    known = trips.where(F.col("id").isNotNull() & F.col("pickup_datetime").isNotNull())
    slots = known.select("pickup_longitude", "pickup_latitude", F.window("pickup_datetime", gap)["start"].alias("slot"), "id", "pickup_datetime")
    return slots.groupBy("pickup_longitude", "pickup_latitude", "slot", "id").agg(
        F.min("pickup_datetime").alias("first_pickup"), F.max("pickup_datetime").alias("last_pickup")
    )


def busy_periods(pickups: DataFrame, gap: str = BUSY_GAP, least: int = 2) -> DataFrame:
    """Unbroken runs of pickups at one point with at least ``least`` different trip ids, from ``pickups_by_slot``.

    Two pickups in one slot always belong together, so only the slots of a point are put in order of time: 48 a day at
    most, whatever the number of trips. Several rows of one id and slot are taken together.
    """
    point = ["pickup_longitude", "pickup_latitude"]
    slots = pickups.groupBy(*point, "slot").agg(F.min("first_pickup").alias("first"), F.max("last_pickup").alias("last"))
    in_order = Window.partitionBy(*point).orderBy("slot")
    follows = F.col("first") <= F.lag("last").over(in_order) + F.expr(f"INTERVAL '{gap}'")
    starts = slots.select(*point, "slot", F.when(~F.coalesce(follows, F.lit(False)), F.col("first")).alias("start"))
    runs = starts.select(*point, "slot", F.last("start", ignorenulls=True).over(in_order).alias("period_start"))
    return (
        pickups.join(runs, [*point, "slot"])
        .groupBy(*point, "period_start")
        .agg(F.max("last_pickup").alias("period_end"), F.count_distinct("id").alias("trips"))
        .where(F.col("trips") >= least)
    )


def unusual_demand(clean: DataFrame, least_spread: float = 1.0, far: float = 5.0) -> DataFrame:
    """Trips per date, district and hour beside what is usual for that weekday, with hours far from it flagged.

    Usual is the median over all dates of the weekday, and the spread is the median distance from it, so single surges
    and holidays don't shift them. Dates outside the time that the export really covers
    (before the first or after the last date with a third of the usual number of trips) are left out; dates between
    them count even without trips. All steps after the first count work on some hundred rows a date.
    """
    hourly = clean.where("pickup_datetime is not null").groupBy(F.to_date("pickup_datetime").alias("trip_date"), "district_start", "hour").agg(F.count("*").alias("trips"))
    daily = hourly.groupBy("trip_date").agg(F.sum("trips").alias("trips"))
    regular = daily.withColumn("median", F.median("trips").over(Window.partitionBy(F.lit(1)))).where(3 * F.col("trips") >= F.col("median"))
    dates = regular.agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last")).where("first is not null")
    hours = (
        dates.select(F.explode(F.sequence("first", "last")).alias("trip_date"))
        .select("trip_date", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("district_start"))
        .select("trip_date", "district_start", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    )
    counts = hours.join(hourly, ["trip_date", "district_start", "hour"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    alike = Window.partitionBy(F.dayofweek("trip_date"), "district_start", "hour")
    away = F.abs(F.col("trips") - F.col("usual"))
    judged = counts.withColumn("usual", F.median("trips").over(alike)).withColumn("spread", F.median(away).over(alike))
    return judged.select("*", (away > far * F.greatest("spread", F.lit(least_spread))).alias("unusual"))


def district_taxis_needed(clean: DataFrame) -> DataFrame:
    """Taxis that must stand in each district at midnight, so that every trip of the date finds one there.

    A trip takes a taxi from its start district and brings it to its end district, each on its own date. What
    is needed is the greatest lead of departures over arrivals since midnight. Both are first summed per moment, of
    which a date has a bounded number. Trips that end before they start or last over ten hours are left out.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    trips = clean.where((end > start) & (end <= start + F.expr(f"INTERVAL {MAX_TRIP_HOURS} HOURS")))
    event = lambda moment, district, out, back: F.struct(
        F.to_date(moment).alias("trip_date"), F.col(district).alias("district"), moment.alias("moment"), F.lit(out).alias("out"), F.lit(back).alias("back")
    )
    events = trips.select(F.inline(F.array(event(start, "district_start", 1, 0), event(end, "district_end", 0, 1))))
    moments = events.groupBy("trip_date", "district", "moment").agg(F.sum("out").alias("out"), F.sum("back").alias("back"))
    since_midnight = Window.partitionBy("trip_date", "district").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    return moments.withColumn("gone", F.sum(F.col("out") - F.col("back")).over(since_midnight)).groupBy("trip_date", "district").agg(
        F.sum("out").alias("departures"), F.sum("back").alias("arrivals"), F.greatest(F.max("gone"), F.lit(0)).alias("taxis_needed")
    )


# ---------------------------------------------------------------- DuckDB reference SQL

PICKUP_HOT_SPOTS_SQL = with_clean_sql(
    """, cells AS (
    SELECT floor(200 * pickup_longitude)::INTEGER AS x, floor(200 * pickup_latitude)::INTEGER AS y, count(*) AS trips,
           sum(pickup_longitude) AS longitudes, sum(pickup_latitude) AS latitudes
    FROM clean GROUP BY ALL
), busy AS (SELECT * FROM cells WHERE trips >= (SELECT sum(trips) FROM cells) / 200),
reached AS (
    SELECT x, y, x AS from_x, y AS from_y FROM busy
    UNION SELECT b.x, b.y, r.from_x, r.from_y FROM reached r JOIN busy b ON abs(b.x - r.x) <= 1 AND abs(b.y - r.y) <= 1
), firsts AS (SELECT x, y, min({'x': from_x, 'y': from_y}) AS spot FROM reached GROUP BY ALL)
SELECT spot.x AS cell_x, spot.y AS cell_y, count(*) AS cells, sum(trips)::BIGINT AS trips,
       sum(longitudes) / sum(trips) AS center_longitude, sum(latitudes) / sum(trips) AS center_latitude
FROM busy JOIN firsts USING (x, y) GROUP BY ALL"""
).replace("WITH", "WITH RECURSIVE", 1)

UNUSUAL_DEMAND_SQL = with_clean_sql(
    """, daily AS (SELECT pickup_datetime::DATE AS d, count(*) AS n FROM clean WHERE pickup_datetime IS NOT NULL GROUP BY ALL),
regular AS (SELECT min(d) AS first, max(d) AS last FROM daily WHERE n >= (SELECT median(n) FROM daily) / 3),
hours AS (
    SELECT d::DATE AS trip_date, district_start, hour
    FROM (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY)) AS d FROM regular) , range(1, 5) a(district_start), range(0, 24) b(hour)
), counts AS (
    SELECT h.trip_date, h.district_start::INTEGER AS district_start, h.hour::INTEGER AS hour, count(c.id) AS trips
    FROM hours h LEFT JOIN clean c ON c.pickup_datetime::DATE = h.trip_date AND c.district_start = h.district_start AND c.hour = h.hour
    GROUP BY ALL
), usual AS (SELECT *, median(trips) OVER (PARTITION BY dayofweek(trip_date), district_start, hour) AS usual FROM counts),
spread AS (SELECT *, median(abs(trips - usual)) OVER (PARTITION BY dayofweek(trip_date), district_start, hour) AS spread FROM usual)
SELECT *, abs(trips - usual) > 5 * greatest(spread, 1) AS unusual FROM spread"""
)

DISTRICT_TAXIS_NEEDED_SQL = with_clean_sql(
    """, trips AS (
    SELECT * FROM clean WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 10 HOURS
), events AS (
    SELECT pickup_datetime AS moment, district_start AS district, 1 AS change FROM trips
    UNION ALL SELECT dropoff_datetime, district_end, -1 FROM trips
), running AS (
    SELECT moment::DATE AS trip_date, district, change,
           sum(change) OVER (PARTITION BY moment::DATE, district ORDER BY moment, change ROWS UNBOUNDED PRECEDING) AS gone
    FROM events
)
SELECT trip_date, district, count(*) FILTER (change = 1) AS departures, count(*) FILTER (change = -1) AS arrivals,
       greatest(max(gone), 0)::BIGINT AS taxis_needed
FROM running GROUP BY ALL"""
)
