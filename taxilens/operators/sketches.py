"""Approximate, mergeable summaries: distinct counts, quantiles, samples and heavy hitters.

Each summary has bounded size per group and merges across tasks, so the
partial aggregate in every task sends a sketch, not rows, to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.calendar import pickup_date
from taxilens.operators.cleaning import clean_trips

# log2 of HLL sketch buckets: about 0.8 percent standard error, 16 KB per group.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """HyperLogLog estimate of distinct texts; small groups are counted exactly.

    The sketch skips empty strings, so every value goes in behind a fixed character.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c), lg_k))


def daily_distinct_trips_approx(trips: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct trip ids per pickup date (null pickup times left out)."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(approx_distinct("id", lg_k).alias("distinct_ids"))
    )


def district_duration_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of trip duration per start district."""
    q = F.percentile_approx("trip_duration", [0.5, 0.9], accuracy)
    return (
        clean.groupBy("district_start")
        .agg(q.alias("_q"))
        .select(
            "district_start",
            F.col("_q")[0].cast("int").alias("p50_s"),
            F.col("_q")[1].cast("int").alias("p90_s"),
        )
    )


def trip_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """Clean trips of a Bernoulli sample: each exported row is kept independently with ``fraction``.

    ``trips`` must be a Parquet table as read. A row is drawn by a hash of the
    seed, its file's name and its place in the file, so a seed gives the same
    rows again however the files are split over tasks.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 32))
    return clean_trips(trips.where(draw < int(fraction * (1 << 32))))


def merge_heavy_hitters(
    summary: DataFrame | None, counts: DataFrame, keys: list[str], capacity: int
) -> DataFrame:
    """Merge exact counts into a Misra-Gries summary of at most ``capacity`` counters.

    Counters of equal keys are added; if more than ``capacity`` remain, the
    (capacity + 1)-th largest count is subtracted from all and non-positive
    counters are dropped. Over a stream of N items every estimate is below
    the true count by at most N / (capacity + 1), and every key holding more
    than that share is kept. ``counts`` and ``summary`` have ``keys`` and ``n``.
    """
    rows = counts if summary is None else summary.unionByName(counts)
    merged = rows.groupBy(*keys).agg(F.sum("n").alias("n"))
    kth = merged.select("n").orderBy(F.desc("n")).offset(capacity).limit(1).collect()
    if not kth:
        return merged
    cut = kth[0]["n"]
    return merged.withColumn("n", F.col("n") - F.lit(cut)).where(F.col("n") > 0)
