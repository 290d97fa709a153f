"""Demand reports from a small stored table of trip counts, refreshed only where the export changed.

The stored table has one row per pickup month, calendar day, hour, vendor and start district, some thousand
a month, whatever the number of trips. Every month carries a mark: its number of rows in the export and a sum over
their hashes, which any added, changed or removed row alters. A refresh takes the marks of the export in one
light pass, cleans and counts only months whose mark is new, and keeps the counts of all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators.cleaning import clean_trips, with_clean_sql
from taxilens.plans.landing import latest_version, publish
from taxilens.session import list_children

#: What a stored count tells apart.
GROUPS = ("day", "day_of_year", "day_of_week", "vendor_id", "hour", "district_start")
#: Columns of the export that the counts depend on.
COUNTED = ("vendor_id", "pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
#: Groups of each report.
REPORTS = {
    "daily_district_counts": ("day", "district_start"),
    "hourly_counts": ("hour",),
    "vendor_day_hour_counts": ("day_of_year", "vendor_id", "hour"),
    "weekend_hourly_counts": ("day_of_week", "hour"),
}


def pickup_month() -> Column:
    """First day of the pickup month as text, empty without a pickup time."""
    return F.coalesce(F.trunc(F.to_date("pickup_datetime"), "month").cast("string"), F.lit(""))


def month_marks(trips: DataFrame) -> dict[str, str]:
    """The mark of every pickup month in the export."""
    total = F.sum(F.xxhash64(*COUNTED).cast("decimal(20,0)"))
    marks = trips.groupBy(pickup_month().alias("month")).agg(F.concat_ws(":", F.count("*"), total).alias("mark"))
    return {row.month: row.mark for row in marks.collect()}


def refresh_counts(trips: DataFrame, uri: str) -> list[str]:
    """Bring the counts stored at ``uri`` up to date with the export; returns the months that were counted."""
    spark = trips.sparkSession
    marks = month_marks(trips)
    stored = spark.read.parquet(latest_version(spark, uri)) if list_children(spark, uri) else None
    known = {} if stored is None else {row.month: row.mark for row in stored.select("month", "mark").distinct().collect()}
    changed = sorted(month for month, mark in marks.items() if known.get(month) != mark)
    if stored is not None and not changed and known.keys() <= marks.keys():
        return []
    month_mark = F.create_map(*[F.lit(x) for month in changed for x in (month, marks[month])]) if changed else F.lit(None)
    counts = (
        clean_trips(trips.where(pickup_month().isin(changed))).groupBy(pickup_month().alias("month"), *GROUPS).agg(F.count("*").alias("trips"))
        .select("month", (month_mark[F.col("month")] if changed else month_mark.cast("string")).alias("mark"), *GROUPS, "trips")
    )
    if stored is not None:
        counts = counts.unionByName(stored.where(F.col("month").isin([m for m in marks if m not in changed])))
    publish(counts.coalesce(1), uri)  # a few thousand rows a month
    return changed


def stored_reports(spark: SparkSession, uri: str) -> DataFrame:
    """All four reports from the counts stored at ``uri``; columns that a report lacks are null."""
    row = lambda name, groups: F.struct(
        F.lit(name).alias("report"), *[(F.col(g) if g in groups else F.lit(None).cast("int")).alias(g) for g in GROUPS], "trips"
    )
    rows = spark.read.parquet(latest_version(spark, uri)).select(F.inline(F.array(*[row(*report) for report in REPORTS.items()])))
    wanted = (F.col("report") != "weekend_hourly_counts") | F.col("day_of_week").isin(1, 7)
    return rows.where(wanted).groupBy("report", *GROUPS).agg(F.sum("trips").alias("trips"))


# DuckDB reference SQL: the four reports straight from the clean trips.
TRIP_REPORTS_SQL = with_clean_sql(
    " UNION ALL ".join(
        f"SELECT '{name}' AS report, {', '.join(g if g in groups else f'NULL::INTEGER AS {g}' for g in GROUPS)}, count(*) AS trips "
        f"FROM clean {'WHERE day_of_week IN (1, 7)' if 'day_of_week' in groups else ''} GROUP BY {', '.join(groups)}"
        for name, groups in REPORTS.items()
    )
)
