"""Data-quality audits of the trip export and the live feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.parse import strip_edges
from taxilens.schema import TRIP_COLUMNS
from taxilens.streaming.decode import DECODED_FEED_SQL, ENRICHED_FEED_SQL


def duplicate_trip_report(trips: DataFrame) -> DataFrame:
    """Trip ids exported more than once: copies, and how many distinct versions.

    A row travels as its id and a fingerprint: two 64-bit hashes of all 11
    columns and a mask of the null ones. A first aggregate collapses exact
    repeats, a second one per id counts copies and versions; both pre-aggregate
    in each task, so a hot id is never gathered raw into one.
    """
    nulls = reduce(lambda mask, c: mask * 2 + F.col(c).isNull().cast("int"), TRIP_COLUMNS, F.lit(0))
    prints = F.xxhash64(*TRIP_COLUMNS), F.xxhash64(F.lit("second"), *TRIP_COLUMNS), nulls
    rows = trips.select("id", *(p.alias(f"_print{i}") for i, p in enumerate(prints)))
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("id")
        .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def missing_from_feed(trips: DataFrame, decoded_feed: DataFrame) -> DataFrame:
    """Distinct trip ids that no decoded feed line carries, compared as exact text.

    Exported and delivered ids are stacked with a flag for their side and
    reduced by one aggregate per id (pre-aggregated in every task, so a
    repeated id costs one row per task), keeping ids seen only on the export
    side. One shuffle and no join, whatever the size of either side.
    """
    exported = trips.select("id", F.lit(True).alias("_exported"), F.lit(False).alias("_delivered"))
    delivered = decoded_feed.where(F.col("id").isNotNull()).select(
        "id", F.lit(False).alias("_exported"), F.lit(True).alias("_delivered")
    )
    sides = exported.unionByName(delivered).groupBy("id").agg(
        F.bool_or("_exported").alias("_exported"), F.bool_or("_delivered").alias("_delivered")
    )
    return sides.where(F.col("_exported") & ~F.col("_delivered")).select("id")


def hourly_reconcile(trips: DataFrame, enriched_feed: DataFrame) -> DataFrame:
    """Rows per pickup hour in the batch export and in the feed, and the gap.

    Both sides are stacked and counted in one aggregate, so there is no join
    and a null hour is simply one more group.
    """
    batch = trips.select(F.hour("pickup_datetime").alias("hour"), F.lit(1).alias("_b"), F.lit(0).alias("_f"))
    feed = enriched_feed.select("hour", F.lit(0).alias("_b"), F.lit(1).alias("_f"))
    counts = batch.unionByName(feed).groupBy("hour").agg(
        F.sum("_b").cast("long").alias("batch_trips"), F.sum("_f").cast("long").alias("feed_lines")
    )
    return counts.withColumn("gap", F.col("batch_trips") - F.col("feed_lines"))



def normalized_flag(c: str = "store_and_fwd_flag"):
    """'Y' or 'N' for a store-and-forward flag written in any case with
    surrounding white space or control characters; null for anything else."""
    text = F.upper(strip_edges(F.col(c)))
    return F.when(text.isin("Y", "N"), text)


def flag_audit(trips: DataFrame) -> DataFrame:
    """Rows per raw store-and-forward flag value, with the value it normalizes to.

    Shows the variants in an export (lower case, padded, carriage returns,
    junk) and what cleaning them would give. A partial + final aggregate on
    the raw text; the number of variants is small.
    """
    return trips.groupBy("store_and_fwd_flag").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("store_and_fwd_flag").alias("flag"),
        normalized_flag().alias("normalized"),
        "rows",
    )


# Longest plausible meter time, in seconds; longer means a meter left running.
MAX_TRIP_SECONDS = 36_000
# Largest accepted gap, in seconds, between the duration and the two trip times.
DURATION_TOLERANCE_SECONDS = 60

# Outcomes of the duration audit, in the order they are tested.
DURATION_OUTCOMES = ("missing", "negative", "zero", "meter_left_running", "disagrees_with_times", "ok")


def duration_audit(trips: DataFrame) -> DataFrame:
    """Rows per trip-duration outcome over the raw export, all outcomes present.

    First matching: 'missing' (null duration), 'negative', 'zero',
    'meter_left_running' (over 10 hours), 'disagrees_with_times' (both trip
    times present and their difference off by more than a minute), else
    'ok'. One global aggregate of conditional counts, unpivoted.
    """
    d = F.col("trip_duration")
    elapsed = F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    outcome = (
        F.when(d.isNull(), F.lit("missing"))
        .when(d < 0, F.lit("negative"))
        .when(d == 0, F.lit("zero"))
        .when(d > MAX_TRIP_SECONDS, F.lit("meter_left_running"))
        .when(F.abs(elapsed - d) > DURATION_TOLERANCE_SECONDS, F.lit("disagrees_with_times"))
        .otherwise(F.lit("ok"))
    )
    counts = trips.select(outcome.alias("outcome")).agg(
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in DURATION_OUTCOMES]
    )
    return counts.unpivot([], list(DURATION_OUTCOMES), "outcome", "rows")


# ---------------------------------------------------------------- DuckDB reference SQL

DUPLICATE_TRIP_REPORT_SQL = f"""SELECT id, sum(n) AS copies, count(*) AS versions
FROM (SELECT {", ".join(TRIP_COLUMNS)}, count(*) AS n FROM taxi_trips GROUP BY ALL)
GROUP BY id HAVING sum(n) > 1"""

FEED_MISSING_TRIPS_SQL = f"""SELECT DISTINCT id FROM taxi_trips
WHERE id NOT IN (SELECT id FROM ({DECODED_FEED_SQL}) WHERE id IS NOT NULL)"""

STREAM_BATCH_HOURLY_RECONCILE_SQL = f"""WITH b AS (
    SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS n FROM taxi_trips GROUP BY ALL
), f AS (
    SELECT hour, count(*) AS n FROM ({ENRICHED_FEED_SQL}) GROUP BY ALL
)
SELECT coalesce(b.hour, f.hour) AS hour, coalesce(b.n, 0) AS batch_trips, coalesce(f.n, 0) AS feed_lines,
       coalesce(b.n, 0) - coalesce(f.n, 0) AS gap
FROM b FULL OUTER JOIN f ON b.hour IS NOT DISTINCT FROM f.hour"""

FLAG_AUDIT_SQL = r"""SELECT store_and_fwd_flag AS flag,
       CASE WHEN upper(regexp_replace(store_and_fwd_flag, '^[\x00-\x20\x7f-\x{9f}]+|[\x00-\x20\x7f-\x{9f}]+$', '', 'g')) IN ('Y', 'N')
            THEN upper(regexp_replace(store_and_fwd_flag, '^[\x00-\x20\x7f-\x{9f}]+|[\x00-\x20\x7f-\x{9f}]+$', '', 'g')) END AS normalized,
       count(*) AS rows
FROM taxi_trips GROUP BY store_and_fwd_flag"""

DURATION_AUDIT_SQL = """WITH judged AS (
    SELECT CASE
        WHEN trip_duration IS NULL THEN 'missing'
        WHEN trip_duration < 0 THEN 'negative'
        WHEN trip_duration = 0 THEN 'zero'
        WHEN trip_duration > 36000 THEN 'meter_left_running'
        WHEN abs(date_diff('second', pickup_datetime, dropoff_datetime) - trip_duration) > 60 THEN 'disagrees_with_times'
        ELSE 'ok' END AS outcome
    FROM taxi_trips
)
SELECT o.outcome, count(j.outcome) AS rows
FROM (VALUES ('missing'), ('negative'), ('zero'), ('meter_left_running'), ('disagrees_with_times'), ('ok')) o(outcome)
LEFT JOIN judged j ON j.outcome = o.outcome
GROUP BY o.outcome"""
