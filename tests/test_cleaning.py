"""Fence, districts, distance and calendar parts on hand-made edge rows."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rows import trip, trips_df
from taxilens.functions.geo import great_circle_km, quadrant
from taxilens.operators.cleaning import cleaning_audit, clean_trips, geofence, with_distance, with_districts
from taxilens.schema import CLEAN_COLUMNS

# (name, pickup, dropoff, districts or None when fenced out, rounded km, kept by cleaning)
EDGES = [
    ("ordinary", (-73.99, 40.75), (-73.95, 40.78), (2, 1), 4.741, True),
    ("box corners", (-74.255536, 40.542743), (-73.701435, 40.915263), (4, 1), 62.413, True),
    ("one micro-degree outside", (-73.99, 40.915264), (-73.95, 40.78), None, None, False),
    ("dropoff outside", (-73.99, 40.75), (-73.7, 40.78), None, None, False),
    ("pickup on the midpoint", (-73.9784855, 40.729003), (-73.95, 40.7), (4, 3), 4.02, True),
    ("just north-east of it", (-73.978485, 40.729004), (-73.99, 40.7), (1, 4), 3.368, True),
    ("stationary", (-73.99, 40.542771), (-73.99, 40.542771), (4, 4), 0.0, False),
    ("rounds to zero", (-73.99, 40.75), (-73.99, 40.750004), (2, 2), 0.0, False),
    ("rounds to one metre", (-73.99, 40.75), (-73.99, 40.750005), (2, 2), 0.001, True),
    ("null coordinate", (-73.99, 40.75), (-73.95, None), None, None, False),
    ("NaN coordinate", (-73.99, 40.75), (-73.95, float("nan")), None, None, False),
    ("at (0, 0)", (0.0, 0.0), (-73.95, 40.78), None, None, False),
    ("swapped", (40.75, -73.99), (-73.95, 40.78), None, None, False),
]


@pytest.fixture(scope="module")
def edges(spark):
    return trips_df(spark, [trip(p, d, id=name) for name, p, d, *_ in EDGES])


def test_fence_districts_distance(edges):
    fenced = {r["id"]: r for r in with_distance(with_districts(geofence(edges))).collect()}
    for name, _, _, districts, km, _ in EDGES:
        if districts is None:
            assert name not in fenced, name
            continue
        row = fenced[name]
        assert (row["district_start"], row["district_end"]) == districts, name
        assert row["distance_km"] == pytest.approx(km, abs=1e-9), name


def test_clean_keeps_positive_distances_only(edges):
    kept = {r["id"] for r in clean_trips(edges).collect()}
    assert kept == {name for name, *_, keep in EDGES if keep}
    assert clean_trips(edges).columns == list(CLEAN_COLUMNS)


def test_repeated_rows_are_kept_per_copy(spark):
    df = trips_df(spark, [trip(id="a"), trip(id="a"), trip(id="b")])
    assert clean_trips(df).count() == 3


def test_cleaning_audit_accounts_for_every_row(spark, edges):
    audit = {r["outcome"]: r["rows"] for r in cleaning_audit(edges).collect()}
    assert audit == {"null_coordinate": 2, "outside_fence": 4, "zero_distance": 2, "kept": 5}
    empty = {r["outcome"]: r["rows"] for r in cleaning_audit(edges.limit(0)).collect()}
    assert empty == {"null_coordinate": 0, "outside_fence": 0, "zero_distance": 0, "kept": 0}


def test_calendar_parts_ignore_the_session_time_zone(spark):
    # 02:30 on the 2024 spring-forward day in New York does not exist in that zone.
    when = dt.datetime(2024, 3, 10, 2, 30)
    df = trips_df(spark, [trip(when=when, id="dst"), trip(when=None, id="null")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = {r["id"]: r for r in clean_trips(df).collect()}
            r = rows["dst"]
            assert (r["day"], r["month"], r["hour"], r["day_of_year"], r["day_of_week"]) == (10, 3, 2, 70, 1)
            assert rows["null"]["hour"] is None and rows["null"]["day_of_week"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_weekday_numbering(spark):
    days = [dt.datetime(2024, 1, d, 12) for d in (5, 6, 7)]  # Friday, Saturday, Sunday
    df = trips_df(spark, [trip(when=w, id=str(w.day)) for w in days])
    got = {r["id"]: r["day_of_week"] for r in clean_trips(df).collect()}
    assert got == {"5": 6, "6": 7, "7": 1}


coord = st.floats(min_value=-80, max_value=80, allow_nan=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(coord, coord, coord, coord), min_size=1, max_size=20))
def test_distance_properties(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    out = df.select(
        great_circle_km("a", "b", "c", "d").alias("ab"),
        great_circle_km("c", "d", "a", "b").alias("ba"),
        great_circle_km("a", "b", "a", "b").alias("same"),
    ).collect()
    for r in out:
        assert r["ab"] >= 0 and not math.isnan(r["ab"])
        assert r["ab"] == pytest.approx(r["ba"], rel=1e-9, abs=1e-6)
        assert r["same"] == 0.0
        assert r["ab"] <= 111.18957696 * 180 + 1e-6


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.floats(-74.3, -73.6, allow_nan=False), st.floats(40.5, 41.0, allow_nan=False)), min_size=1, max_size=30))
def test_districts_partition_the_plane(spark, points):
    df = spark.createDataFrame(points, "lon double, lat double")
    for r in df.select("lon", "lat", quadrant("lon", "lat").alias("q")).collect():
        east, north = r["lon"] > -73.9784855, r["lat"] > 40.729003
        assert r["q"] == {(True, True): 1, (False, True): 2, (True, False): 3, (False, False): 4}[(east, north)]


def test_quadrant_null_and_nan(spark):
    df = spark.createDataFrame([(None, 40.0), (-73.0, float("nan"))], "lon double, lat double")
    assert [r["q"] for r in df.select(quadrant("lon", "lat").alias("q")).collect()] == [None, None]


def test_no_python_in_cleaning_and_fence_pushed_down(spark, data_root):
    from taxilens.sources.tables import read_trips, table_path

    df = clean_trips(read_trips(spark, table_path(f"{data_root}/sf0.001", "taxi_trips")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(pickup_latitude)" in plan or "GreaterThanOrEqual(pickup_latitude" in plan
    assert "Exchange" not in plan


def test_report_prunes_unused_columns(spark, data_root):
    from taxilens.operators.reports import hourly_counts
    from taxilens.sources.tables import read_trips, table_path

    df = hourly_counts(clean_trips(read_trips(spark, table_path(f"{data_root}/sf0.001", "taxi_trips"))))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "store_and_fwd_flag" not in read_schema and "vendor_id" not in read_schema and "id:" not in read_schema.replace("_id", "")
