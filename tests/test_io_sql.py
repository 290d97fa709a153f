"""CSV round trips, landing, SQL functions and word count."""

import datetime as dt

from pyspark.sql import functions as F

from rows import trip, trips_df
from taxilens.functions.geo import great_circle_km, quadrant
from taxilens.operators.cleaning import clean_trips
from taxilens.operators.text import word_count
from taxilens.plans import landing
from taxilens.plans.sql import district_whole_km, register_trip_sql
from taxilens.schema import TRIP_COLUMNS
from taxilens.sources.csv import read_trips_csv, read_trips_csv_inferred, write_trips_csv

# Made-up trips with awkward text, numbers and times, for the round-trip test.
ODD = [
    trip(id=" spaced ", flag=" N "),
    trip(id="cr\r", flag="N\r"),
    trip(id="multi\nline", flag="y"),
    trip(id='quote"d,comma', flag=""),
    trip(id="nan", pickup=(float("nan"), 40.75)),
    trip(id="micros", when=dt.datetime(2025, 3, 9, 2, 30, 0, 123456)),
    trip(id="nulls", vendor=None, passengers=None, duration=None, flag=None, when=None),
    trip(id="precise", pickup=(-73.98423004150391, 40.74956512451172)),
    trip(id="junk", flag="x" * 700),
    trip(id="negative zero", pickup=(-0.0, 0.0)),
]


def _multiset(df):
    def norm(v):
        if isinstance(v, float) and v != v:
            return "NaN"
        return v

    return sorted((tuple(norm(v) for v in r) for r in df.select(*TRIP_COLUMNS).collect()), key=repr)


def test_csv_round_trip_is_lossless(spark, scratch):
    original = trips_df(spark, ODD + ODD[:2] + [trip(id="\u0000"), trip(id="", flag="\u0000")])
    path = f"{scratch}/csv"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        write_trips_csv(original, path, max_records_per_file=4)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        back = read_trips_csv(spark, path)
        assert _multiset(back) == _multiset(original)
        assert back.schema == original.schema
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_large_csv_file_is_read_by_several_tasks(spark, scratch):
    write_trips_csv(trips_df(spark, [trip(id=str(i)) for i in range(3000)]).coalesce(1), f"{scratch}/csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        split = read_trips_csv(spark, f"{scratch}/csv", multi_line=False)
        assert split.rdd.getNumPartitions() > 2 and split.select("id").distinct().count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_inferred_csv_keeps_wall_clock_times(spark, scratch):
    path = f"{scratch}/csv"
    write_trips_csv(trips_df(spark, [trip(id="a", when=dt.datetime(2024, 3, 10, 2, 30))]), path)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = read_trips_csv_inferred(spark, path)
        assert dict(df.dtypes)["pickup_datetime"] == "timestamp_ntz"
        assert df.select(F.hour("pickup_datetime")).collect()[0][0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_landing_replaces_and_prunes_partitions(spark, scratch):
    rows = [trip(id="jan", when=dt.datetime(2025, 1, 5, 3)), trip(id="mar", when=dt.datetime(2025, 3, 5, 3)), trip(id="none", when=None)]
    uri = f"{scratch}/landed"
    trips = trips_df(spark, rows)
    first = landing.land_trips(trips, uri)
    second = landing.land_trips(trips, uri)
    assert first != second and landing.latest_version(spark, uri) == second
    plain = spark.read.parquet(uri)
    assert sorted(r["id"] for r in plain.collect()) == ["jan", "mar", "none"] and set(plain.columns) == set(clean_trips(trips).columns)
    back = landing.read_landed(spark, uri)
    assert sorted(r["id"] for r in back.collect()) == ["jan", "mar", "none"]
    assert back.columns == clean_trips(trips).columns
    march = landing.month_hourly_counts(spark, uri, 3)
    assert [tuple(r) for r in march.collect()] == [(3, 1)]
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan


def test_sql_functions_equal_column_expressions(spark):
    df = spark.createDataFrame(
        [(-73.99, 40.75, -73.95, 40.78), (-73.9784855, 40.729003, -73.95, 40.7), (None, 40.7, -73.9, 40.7), (-73.99, 40.75, -73.99, 40.75)],
        "lon1 double, lat1 double, lon2 double, lat2 double",
    )
    register_trip_sql(spark, trips_df(spark, [trip()]), "probe_trips")
    df.createOrReplaceTempView("probe_points")
    sql_rows = spark.sql(
        "SELECT quadrant(lon1, lat1) AS q, great_circle_km(lat1, lon1, lat2, lon2) AS km, whole_km(great_circle_km(lat1, lon1, lat2, lon2)) AS w FROM probe_points"
    ).collect()
    api_rows = df.select(
        quadrant("lon1", "lat1").alias("q"),
        great_circle_km("lat1", "lon1", "lat2", "lon2").alias("km"),
        great_circle_km("lat1", "lon1", "lat2", "lon2").cast("long").alias("w"),
    ).collect()
    assert [tuple(r) for r in sql_rows] == [tuple(r) for r in api_rows]


def test_sql_report_equals_dataframe_report(spark, data_root):
    from taxilens.operators.reports import district_avg_distance
    from taxilens.plans.jobs import clean

    c = clean(spark, f"{data_root}/sf0.001")
    via_sql = {r[0]: r[1] for r in district_whole_km(spark, c).collect()}
    via_api = {r["district_start"]: r["avg_whole_km"] for r in district_avg_distance(c).collect()}
    assert via_sql == via_api and len(via_sql) == 4


def test_word_count_whitespace_rules(spark):
    # Made-up text for the test.
    docs = spark.createDataFrame(
        [("Taxi taxi taxi,\tcab\ncab\x0bcab\x0ccab\r\n",), (None,), ("  ",), ("a b a",)], "text string"
    )
    got = {r["word"]: r["occurrences"] for r in word_count(docs).collect()}
    assert got == {"Taxi": 1, "taxi": 1, "taxi,": 1, "cab": 4, "a b": 1, "a": 1}


def test_command_line_runs_a_job(spark, data_root, scratch, capsys):
    from taxilens.__main__ import available_jobs, main

    assert {"hourly_counts", "live_hourly_counts", "trip_landing"} <= set(available_jobs())
    main(["list"])
    assert "hourly_counts" in capsys.readouterr().out
    out = f"{scratch}/hourly"
    main(["run", "hourly_counts", "--tables", f"{data_root}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_splittable_csv_read_keeps_carriage_returns(spark, scratch):
    rows = [r for r in ODD if "\n" not in (r[0] or "") + (r[9] or "")]
    original = trips_df(spark, rows)
    path = f"{scratch}/csv"
    write_trips_csv(original, path)
    assert _multiset(read_trips_csv(spark, path, multi_line=False)) == _multiset(original)
