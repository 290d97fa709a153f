"""Sketches against exact answers, and models against brute-force versions or quality laws."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rows import trip, trips_df
from taxilens.operators import models, sketches
from taxilens.operators.cleaning import clean_trips
from taxilens.plans import jobs


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


def test_daily_distinct_within_error(spark, sample_dir):
    trips = jobs.trips(spark, sample_dir)
    approx = {r[0]: r[1] for r in sketches.daily_distinct_trips_approx(trips).collect()}
    exact = {
        r[0]: r[1]
        for r in trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.to_date("pickup_datetime"))
        .agg(F.countDistinct("id"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    errors = [abs(approx[d] / exact[d] - 1) for d in exact]
    assert sum(errors) / len(errors) <= 0.02 and max(errors) <= 0.10
    assert all(approx[d] == exact[d] for d in exact if exact[d] <= 100)


def test_distinct_counts_large_group(spark):
    df = spark.range(200_000).select(F.format_string("id%07d", F.col("id") % 150_000).alias("id"))
    est = df.agg(sketches.approx_distinct("id")).collect()[0][0]
    assert abs(est / 150_000 - 1) <= 0.03


def test_quantiles_within_rank_bound(spark, sample_dir):
    clean = jobs.clean(spark, sample_dir)
    got = {r["district_start"]: r for r in sketches.district_duration_quantiles(clean).collect()}
    for d, row in got.items():
        values = sorted(r[0] for r in clean.where(F.col("district_start") == d).select("trip_duration").collect() if r[0] is not None)
        n = len(values)
        for q, v in ((0.5, row["p50_s"]), (0.9, row["p90_s"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark, sample_dir):
    clean, draw = jobs.clean(spark, sample_dir), lambda: sorted(map(tuple, sketches.trip_sample(jobs.trips(spark, sample_dir), 0.01, seed=7).select("id", "pickup_datetime").collect()))
    a = draw()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        assert draw() == a  # other splits, same rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    n_all = clean.count()
    assert abs(len(a) - 0.01 * n_all) <= 4 * math.sqrt(0.0099 * n_all) + 1


def test_heavy_hitter_summary_error_bound(spark):
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.zeros(3000), rng.integers(1, 5000, 7000)]).astype(int)
    parts = np.array_split(keys, 5)
    summary = None
    for part in parts:
        counts = spark.createDataFrame([(int(k),) for k in part], "k bigint").groupBy("k").agg(F.count(F.lit(1)).alias("n"))
        summary = sketches.merge_heavy_hitters(summary, counts, ["k"], capacity=100)
        summary = spark.createDataFrame(summary.collect(), summary.schema)
    est = {r["k"]: r["n"] for r in summary.collect()}
    exact = dict(zip(*np.unique(keys, return_counts=True)))
    n = len(keys)
    assert len(est) <= 100
    for k, c in exact.items():
        assert 0 <= c - est.get(k, 0) <= n / 101
    assert est[0] >= 3000 - n / 101


def _lloyd(points, centres, rounds=100):
    centres = np.array(centres, dtype=float)
    prev = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        new = np.array([points[assign == k].mean(axis=0) if (assign == k).any() else centres[k] for k in range(len(centres))])
        if prev is not None and (assign == prev).all():
            return new, np.bincount(assign, minlength=len(centres))
        prev, centres = assign, new
    return centres, np.bincount(assign, minlength=len(centres))


def test_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    lon = np.concatenate([rng.normal(-73.98, 0.02, 300), rng.normal(-73.80, 0.02, 150), np.full(60, -73.790212)])
    lat = np.concatenate([rng.normal(40.75, 0.02, 300), rng.normal(40.65, 0.02, 150), np.full(60, 40.646931)])
    rows = [trip(pickup=(float(x), float(y)), dropoff=(float(x) + 0.01, float(y)), id=str(i)) for i, (x, y) in enumerate(zip(lon, lat))]
    clean = clean_trips(trips_df(spark, rows))
    pts = np.array([(r[0], r[1]) for r in clean.select("pickup_longitude", "pickup_latitude").collect()])
    centres, counts = _lloyd(pts, models.DISTRICT_CENTRES)
    got = {r["cluster"]: r for r in models.pickup_kmeans(clean).collect()}
    for k in range(4):
        assert got[k + 1]["trips"] == counts[k]
        assert got[k + 1]["center_longitude"] == pytest.approx(centres[k][0], abs=1e-9)
        assert got[k + 1]["center_latitude"] == pytest.approx(centres[k][1], abs=1e-9)


def test_stationary_shares(spark):
    # Two districts trading taxis, district 3 keeps its own, district 4 only receives.
    flows = [(1, 2)] * 3 + [(2, 1)] * 1 + [(2, 2)] * 1 + [(3, 4)] * 2
    points = {1: (-73.90, 40.80), 2: (-74.00, 40.80), 3: (-73.90, 40.70), 4: (-74.00, 40.70)}
    # A trip within a district must move to survive cleaning.
    rows = [
        trip(pickup=points[s], dropoff=points[e] if s != e else (points[e][0] - 0.01, points[e][1] + 0.01), id=f"{i}")
        for i, (s, e) in enumerate(flows)
    ]
    got = {r["district"]: r["share"] for r in models.district_flow_stationary(clean_trips(trips_df(spark, rows))).collect()}
    p = np.array([[0, 1, 0, 0], [0.5, 0.5, 0, 0], [0, 0, 0, 1], [0, 0, 0, 1]], dtype=float)
    share = np.full(4, 0.25)
    for _ in range(10_000):
        nxt = share @ p
        done = np.abs(nxt - share).max() <= 1e-12
        share = nxt
        if done:
            break
    assert sum(got.values()) == pytest.approx(1.0)
    for d in range(1, 5):
        assert got[d] == pytest.approx(share[d - 1], abs=1e-12)


def test_duration_model_beats_constant(spark, sample_dir):
    clean = jobs.clean(spark, sample_dir)
    scored = models.trip_duration_model(clean)
    assert scored.count() == clean.count()
    assert scored.where(F.col("predicted_s").isNull() | F.isnan("predicted_s") | (F.col("predicted_s") <= 0)).count() == 0
    truth = clean.select("id", "trip_duration").dropDuplicates(["id"])
    joined = scored.dropDuplicates(["id"]).join(truth, "id").where(F.col("trip_duration").between(60, 10800))
    stats = joined.select(
        (F.log("predicted_s") - F.log("trip_duration")).alias("err"), F.log("trip_duration").alias("y")
    ).agg(F.sqrt(F.avg(F.col("err") ** 2)).alias("rmse"), F.stddev_pop("y").alias("base")).collect()[0]
    assert stats["rmse"] <= 0.75 * stats["base"]


def test_forecast_covers_recent_keys(spark, sample_dir):
    out = models.hourly_demand_forecast(jobs.clean(spark, sample_dir))
    rows = out.collect()
    assert rows and len({r["forecast_date"] for r in rows}) == 1
    assert all(r["forecast_trips"] >= 0 for r in rows)


def test_sample_bound_holds_per_district(spark, sample_dir):
    clean = jobs.clean(spark, sample_dir)
    totals = {r[0]: r[1] for r in clean.groupBy("district_start").count().collect()}
    picked = {r[0]: r[1] for r in sketches.trip_sample(jobs.trips(spark, sample_dir), 0.01).groupBy("district_start").count().collect()}
    for d, n in totals.items():
        assert abs(picked.get(d, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_stream_distinct_ids_per_hour_within_error(spark, sample_dir):
    from taxilens.sources.tables import read_feed, table_path
    from taxilens.streaming import jobs as stream_jobs
    from taxilens.streaming.decode import decode_trips, enrich

    approx = {r["hour"]: r["distinct_ids"] for r in stream_jobs.run_stream_distinct_trips_approx(spark, sample_dir).collect()}
    lines = enrich(decode_trips(read_feed(spark, table_path(sample_dir, "trip_feed"))))
    exact = {
        r[0]: r[1]
        for r in lines.where(F.col("id").isNotNull() & F.col("hour").isNotNull())
        .groupBy("hour").agg(F.countDistinct("id")).collect()
    }
    assert approx.keys() == exact.keys()
    errors = [abs(approx[h] / exact[h] - 1) for h in exact]
    assert sum(errors) / len(errors) <= 0.02 and max(errors) <= 0.10
    assert all(approx[h] == exact[h] for h in exact if exact[h] <= 100)


def test_stream_top_points_heavy_hitters(spark, sample_dir):
    from taxilens.sources.tables import read_feed, table_path
    from taxilens.streaming import jobs as stream_jobs
    from taxilens.streaming.decode import decode_trips, pickup_is_known

    got = {(r[0], r[1]): r[2] for r in stream_jobs.run_stream_top_pickup_points(spark, sample_dir).collect()}
    points = decode_trips(read_feed(spark, table_path(sample_dir, "trip_feed"))).where(pickup_is_known())
    n = points.count()
    exact = {(r[0], r[1]): r[2] for r in points.groupBy("pickup_longitude", "pickup_latitude").count().collect()}
    assert len(got) <= 10
    for point, count in exact.items():
        if count > 0.01 * n:
            assert point in got
    for point, est in got.items():
        assert abs(est - exact[point]) <= 0.001 * n


def test_forecast_beats_previous_day_on_held_out_days(spark, data_root):
    import datetime as dt

    clean = jobs.clean(spark, f"{data_root}/sf0.1")
    actual_rows = (
        clean.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias("d"), "district_start", "hour")
        .count()
        .collect()
    )
    actual = {(r["d"], r["district_start"], r["hour"]): r["count"] for r in actual_rows}
    model_err = naive_err = 0.0
    for target in [dt.date(2025, 6, 1) + dt.timedelta(days=i) for i in range(0, 28, 3)]:
        forecast = {(r["district_start"], r["hour"]): r["forecast_trips"] for r in models.hourly_demand_forecast(clean, target=target).collect()}
        keys = {(d, h) for (day, d, h) in actual if day == target} | set(forecast)
        for d, h in keys:
            truth = actual.get((target, d, h), 0)
            model_err += abs(forecast.get((d, h), 0.0) - truth)
            naive_err += abs(actual.get((target - dt.timedelta(days=1), d, h), 0) - truth)
    assert model_err < naive_err


def test_stationary_shares_edge_cases():
    assert models.stationary_shares([]) == []
    # A two-district cycle never settles: equal shares stay equal.
    assert models.stationary_shares([(1, 2, 5), (2, 1, 5)]) == [(1, 0.5), (2, 0.5)]
    # District 3 only receives taxis, so in the long run it holds them all.
    shares = dict(models.stationary_shares([(1, 3, 1), (2, 3, 4), (1, 2, 1)]))
    assert shares[3] == pytest.approx(1.0) and shares[1] == pytest.approx(0.0) and shares[2] == pytest.approx(0.0)
    # Rounds are capped.
    capped = dict(models.stationary_shares([(1, 2, 1), (2, 2, 1), (2, 1, 1)], max_rounds=1))
    assert capped == {1: pytest.approx(0.25), 2: pytest.approx(0.75)}


def test_distinct_ids_count_the_empty_text(spark):
    day = dt.datetime(2025, 1, 6, 10)
    trips = trips_df(spark, [trip(id=i, when=day) for i in ("", "a", "b", "a")])
    assert sketches.daily_distinct_trips_approx(trips).first()["distinct_ids"] == 3


def test_forecast_ignores_misdated_trips(spark, sample_dir):
    clean = jobs.clean(spark, sample_dir)
    stray = clean.limit(1).withColumn("pickup_datetime", F.lit(dt.datetime(2035, 1, 1)).cast("timestamp_ntz"))
    usual = sorted(map(tuple, models.hourly_demand_forecast(clean).collect()), key=str)
    assert usual == sorted(map(tuple, models.hourly_demand_forecast(clean.unionByName(stray)).collect()), key=str) and len(usual) > 50


def test_duration_model_without_trips_to_learn_from(spark):
    untrained = clean_trips(trips_df(spark, [trip(id="a", duration=5)]))
    assert [tuple(r) for r in models.trip_duration_model(untrained).collect()] == [("a", models.UNTRAINED_SECONDS)]
    assert models.trip_duration_model(untrained.limit(0)).count() == 0
