"""Small models fitted on clean trips: clusters, district flows, duration and demand.

The data-heavy part of each model (assignment passes, flow counts, the
normal-equation statistics of a regression, daily counts) runs as Spark
aggregates over all trips; only bounded results (4 centres, a 4 x 4 flow
matrix, model coefficients) are handled outside them.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.calendar import pickup_date

# Initial k-means centres, one per district, at the centres of the four
# quadrants of the city box: (longitude, latitude) for districts 1 to 4.
DISTRICT_CENTRES = (
    (-73.83996025, 40.822133),
    (-74.11701075, 40.822133),
    (-73.83996025, 40.635873),
    (-74.11701075, 40.635873),
)


def _nearest(centres, x: str, y: str):
    """Index (1-based) of the nearest centre by Euclidean distance, ties to the lower index."""
    d = [(F.col(x) - F.lit(cx)) ** 2 + (F.col(y) - F.lit(cy)) ** 2 for cx, cy in centres]
    expr = F.lit(len(centres))
    # Built from the last centre back so that earlier (lower) indices win ties.
    for i in range(len(centres) - 2, -1, -1):
        wins = F.lit(True)
        for j in range(i + 1, len(centres)):
            wins = wins & (d[i] <= d[j])
        expr = F.when(wins, F.lit(i + 1)).otherwise(expr)
    return expr


def pickup_kmeans(
    clean: DataFrame,
    centres=DISTRICT_CENTRES,
    max_rounds: int = 100,
    x: str = "pickup_longitude",
    y: str = "pickup_latitude",
) -> DataFrame:
    """Lloyd's k-means on pickup points, seeded at the district centres.

    Identical points are first counted once (the taxi rank alone holds a
    tenth of all trips), and the weighted points are persisted. Each round is
    one aggregate pass that assigns every point to its nearest centre and sums
    the new centres. Iteration stops when no assignment changes, or after
    ``max_rounds``; that is only looked at, in a pass of its own, when all
    clusters are as large as in the round before, as otherwise some point has
    moved. A centre without points stays where it is.
    """
    spark = clean.sparkSession
    points = (
        clean.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(x, y)
        .agg(F.count(F.lit(1)).alias("w"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    k = len(centres)
    current = [tuple(map(float, c)) for c in centres]
    previous = None
    stats, sizes = {}, None
    try:
        for _ in range(max_rounds):
            rows = (
                points.select(_nearest(current, x, y).alias("c"), x, y, "w")
                .groupBy("c")
                .agg(
                    F.sum(F.col(x) * F.col("w")).alias("sx"),
                    F.sum(F.col(y) * F.col("w")).alias("sy"),
                    F.sum("w").alias("n"),
                )
                .collect()
            )
            stats = {r["c"]: r for r in rows}
            before, sizes = sizes, {r["c"]: r["n"] for r in rows}
            settled = sizes == before and points.where(_nearest(current, x, y) != _nearest(previous, x, y)).isEmpty()
            previous, current = current, [
                (stats[i + 1]["sx"] / stats[i + 1]["n"], stats[i + 1]["sy"] / stats[i + 1]["n"])
                if i + 1 in stats and stats[i + 1]["n"] > 0
                else current[i]
                for i in range(k)
            ]
            if settled:
                break
    finally:
        points.unpersist()
    result = [
        (i + 1, current[i][0], current[i][1], int(stats[i + 1]["n"]) if i + 1 in stats else 0)
        for i in range(k)
    ]
    return spark.createDataFrame(
        result, "cluster int, center_longitude double, center_latitude double, trips bigint"
    )


def stationary_shares(flows: list[tuple[int, int, int]], tolerance: float = 1e-12, max_rounds: int = 10_000):
    """Power iteration over (start, end, trips) flows: [(district, share)], districts ascending.

    p(i, j) is the share of trips from i that end in j; a district nobody
    leaves keeps its taxis. Shares start equal over the districts seen at
    either end and are updated until no share moves more than ``tolerance``,
    or for ``max_rounds`` rounds.
    """
    districts = sorted({s for s, _, _ in flows} | {e for _, e, _ in flows})
    if not districts:
        return []
    index = {d: i for i, d in enumerate(districts)}
    n = len(districts)
    counts = np.zeros((n, n))
    for s, e, c in flows:
        counts[index[s], index[e]] += c
    out = counts.sum(axis=1)
    p = np.where(out[:, None] > 0, counts / np.where(out > 0, out, 1)[:, None], np.eye(n))
    share = np.full(n, 1.0 / n)
    for _ in range(max_rounds):
        nxt = share @ p
        done = np.max(np.abs(nxt - share)) <= tolerance
        share = nxt
        if done:
            break
    return [(int(d), float(v)) for d, v in zip(districts, share)]


def district_flow_stationary(
    clean: DataFrame, tolerance: float = 1e-12, max_rounds: int = 10_000
) -> DataFrame:
    """Long-run share of taxis per district from start-to-end flows (power iteration).

    The flows are counted by a distributed aggregate (pre-aggregated in
    every task). Their table has at most 16 rows, one per pair of the 4
    districts, whatever the data volume, so it is collected and the
    iteration over the 4 x 4 matrix runs on the driver.
    """
    flows = (
        clean.where(F.col("district_start").isNotNull() & F.col("district_end").isNotNull())
        .groupBy("district_start", "district_end")
        .agg(F.count(F.lit(1)).alias("trips"))
        .collect()
    )
    shares = stationary_shares([(r[0], r[1], r[2]) for r in flows], tolerance, max_rounds)
    return clean.sparkSession.createDataFrame(shares, "district int, share double")


# Trip durations used for training, in seconds.
MIN_TRAIN_SECONDS = 60
MAX_TRAIN_SECONDS = 10_800
# Predicted where no trip can be learned from.
UNTRAINED_SECONDS = 600.0
# A date belongs to the history when it has this share of a usual day's trips.
USUAL_SHARE = 0.1


def duration_features(clean: DataFrame) -> DataFrame:
    """Features known at pickup plus the trip geometry; nulls become zero indicators."""
    km = F.coalesce(F.col("distance_km"), F.lit(0.0))
    cols = {
        "f_log_km": F.log1p(km),
        "f_km": km,
        "f_sqrt_km": F.sqrt(km),
        "f_passengers": F.coalesce(F.col("passenger_count"), F.lit(1)).cast("double"),
    }
    for h in range(24):
        cols[f"f_hour_{h}"] = F.when(F.col("hour") == h, 1.0).otherwise(0.0)
    for d in range(1, 8):
        cols[f"f_dow_{d}"] = F.when(F.col("day_of_week") == d, 1.0).otherwise(0.0)
    for s in range(1, 5):
        for e in range(1, 5):
            cols[f"f_od_{s}{e}"] = F.when(
                (F.col("district_start") == s) & (F.col("district_end") == e), 1.0
            ).otherwise(0.0)
    for v in (1, 2):
        cols[f"f_vendor_{v}"] = F.when(F.col("vendor_id") == v, 1.0).otherwise(0.0)
    return clean.withColumns(cols)


def trip_duration_model(clean: DataFrame) -> DataFrame:
    """Fit ln(duration) on pickup-time and geometry features; score every clean trip.

    A linear model on log duration, fitted with Spark ML's normal-equation
    solver: one distributed pass gathers the feature cross-products, the
    bounded coefficient vector is solved on the driver, and scoring is a
    plain projection. Predictions are exp(fitted log): positive, and finite as
    all features are bounded by the city box. Without any trip to learn from,
    every prediction is ``UNTRAINED_SECONDS``.
    """
    featured = duration_features(clean)
    names = [c for c in featured.columns if c.startswith("f_")]
    # One array expression turned into a vector: cheaper per row than assembling 53 columns.
    vector = array_to_vector(F.array(*[F.col(n).cast("double") for n in names])).alias("features")
    train = featured.where(F.col("trip_duration").between(MIN_TRAIN_SECONDS, MAX_TRAIN_SECONDS)).select(
        vector, F.log(F.col("trip_duration").cast("double")).alias("label")
    )
    if train.isEmpty():
        return clean.select("id", F.lit(UNTRAINED_SECONDS).alias("predicted_s"))
    model = LinearRegression(solver="normal", regParam=1e-6, elasticNetParam=0.0).fit(train)
    scored = model.transform(featured.select("id", vector))
    return scored.select("id", F.exp("prediction").alias("predicted_s"))


def hourly_demand_forecast(clean: DataFrame, weeks: int = 4, target: dt.date | None = None) -> DataFrame:
    """Forecast trips per start district and hour for one day.

    ``target`` defaults to the day after the history ends: the last date with a
    usual number of trips, so that a few misdated trips do not count. Only trips
    before the target are used. For each (district, hour) seen in the last ``weeks`` weeks:
    the mean of the same weekday over those weeks, blended half and half
    with the mean of the last seven days. Days without trips count as zero
    in both means, and they need no rows: the sums are divided by the number
    of days in each window. One pass of daily counts (a small aggregate)
    feeds both means.
    """
    dated = clean.where(F.col("pickup_datetime").isNotNull()).withColumn("pickup_date", pickup_date())
    spark = clean.sparkSession
    schema = "forecast_date date, district_start int, hour int, forecast_trips double"
    if target is None:
        dates = dated.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n"))
        # The mean over trips, not dates, of their date's trips: strays hardly weigh in it.
        usual = dates.agg(F.try_divide(F.sum(F.col("n") * F.col("n")), F.sum("n"))).first()[0] or 0.0
        last = dates.where(F.col("n") >= USUAL_SHARE * usual).agg(F.max("pickup_date").alias("d")).first()["d"]
        if last is None:
            return spark.createDataFrame([], schema)
        target = last + dt.timedelta(days=1)
    last = target - dt.timedelta(days=1)
    first = target - dt.timedelta(days=7 * weeks)
    same_days = [target - dt.timedelta(days=7 * w) for w in range(1, weeks + 1)]
    recent_start = target - dt.timedelta(days=7)
    daily = (
        dated.where(F.col("pickup_date").between(F.lit(first), F.lit(last)))
        .groupBy("pickup_date", "district_start", "hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    same = F.sum(F.when(F.col("pickup_date").isin(*same_days), F.col("trips")).otherwise(0)) / weeks
    recent = F.sum(F.when(F.col("pickup_date") >= F.lit(recent_start), F.col("trips")).otherwise(0)) / 7
    return daily.groupBy("district_start", "hour").agg(
        (0.5 * same + 0.5 * recent).alias("forecast_trips")
    ).select(
        F.lit(target).alias("forecast_date"), "district_start", "hour", "forecast_trips"
    )
