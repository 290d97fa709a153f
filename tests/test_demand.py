"""Ride sharing, lookups as of a moment, stored counts and demand reports over small made-up trips."""

import datetime as dt
import glob
import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows
from rows import T0, trip, trips_df
from taxilens.operators.cleaning import clean_trips
from taxilens.operators.demand import district_taxis_needed, joined_cells, unusual_demand
from taxilens.operators.reports import trips_at
from taxilens.operators.sharing import SHAREABLE_TRIPS_SQL, shareable_trips
from taxilens.plans import landing, report_store


def duck_over(trips):
    con = duckdb.connect()
    con.register("taxi_trips", trips.toPandas())
    return con


def test_partners_are_found_across_all_cell_borders(spark):
    say = random.Random(8)
    place = lambda lon, lat: (lon + say.uniform(-0.02, 0.02), lat + say.uniform(-0.015, 0.015))
    rows = [trip(place(-73.98, 40.73), place(-73.95, 40.78), T0 + dt.timedelta(seconds=say.randrange(2400)), f"t{say.randrange(350)}") for _ in range(400)]
    # One id alone, twice; two ids exactly ten minutes apart; two a second more; no pickup time.
    rows += [trip((-74.2, 40.6), id="a"), trip((-74.2, 40.6), id="a")]
    rows += [trip((-74.1, 40.6), id="b"), trip((-74.1, 40.6), when=T0 + dt.timedelta(seconds=600), id="c")]
    rows += [trip((-74.0, 40.6), id="d"), trip((-74.0, 40.6), when=T0 + dt.timedelta(seconds=601), id="e"), trip(when=None, id="f")]
    trips = trips_df(spark, rows)
    result = shareable_trips(clean_trips(trips))
    assert_same_rows(result, duck_over(trips), SHAREABLE_TRIPS_SQL)
    shared, total = result.agg(F.sum("shareable"), F.sum("trips")).first()
    assert 20 < shared < total == len(rows)


def test_a_crowded_rank_is_settled_by_counting(spark):
    crowd = spark.range(200_000).select(F.concat(F.lit("t"), F.col("id") % 150_000).alias("id"))
    [one] = trips_df(spark, [trip()]).drop("id").collect()
    trips = crowd.select("id", *[F.lit(one[c]).alias(c) for c in one.asDict()])
    assert [tuple(r)[2:] for r in shareable_trips(clean_trips(trips)).collect()] == [(200_000, 200_000)]


def test_a_lookup_skips_trips_of_other_districts_and_hours(spark, scratch):
    say = random.Random(2)
    point = lambda: (say.uniform(-74.2, -73.75), say.uniform(40.56, 40.9))
    rows = [trip(point(), when=T0 + dt.timedelta(hours=say.randrange(2000)), id=str(i)) for i in range(6000)] + [trip(when=None)] * 2
    uri, per_group = f"{scratch}/landed", 20
    landing.land_trips(trips_df(spark, rows), uri)
    before = landing.read_landed(spark, uri)
    answer = sorted(map(str, trips_at(before, -73.99, 40.75, 18).collect()))
    landing.lay_out_for_lookups(spark, uri, per_group)
    after = landing.read_landed(spark, uri)
    assert sorted(map(str, after.collect())) == sorted(map(str, clean_trips(trips_df(spark, rows)).collect()))
    assert sorted(map(str, trips_at(after, -73.99, 40.75, 18).collect())) == answer

    read = 0
    for file in glob.glob(f"{landing.latest_version(spark, uri)}/month=*/*.parquet"):
        about = pq.ParquetFile(file).metadata
        for group in (about.row_group(i) for i in range(about.num_row_groups)):
            values = {group.column(c).path_in_schema: group.column(c).statistics for c in range(group.num_columns)}
            inside = lambda name, value: values[name].has_min_max and values[name].min <= value <= values[name].max
            read += group.num_rows if inside("district_start", 2) and inside("hour", 18) else 0
    # Beside the answer, the ends of its row groups and the two that hold a change of district, in each of four months.
    assert len(answer) <= read <= len(answer) + 4 * per_group * 4


def test_a_refresh_counts_only_months_that_changed(spark, scratch):
    month = lambda m, id="t", hour=9, **more: trip(when=None if m is None else dt.datetime(2025, m, 4, hour), id=id, **more)
    first = [month(1), month(1), month(2, hour=7), month(3), month(None)]
    outside = trip((-75.0, 40.7), when=dt.datetime(2025, 5, 1))
    steps = [
        (first, ["", "2025-01-01", "2025-02-01", "2025-03-01"]),
        (first, []),
        ([*first, month(2, "new", vendor=2)], ["2025-02-01"]),
        ([*first[:3], month(None)], ["2025-02-01"]),  # March has lost its only trip
        ([*first[1:3], month(None)], ["2025-01-01"]),
        (first[1:3], []),
        ([*first[1:3], outside], ["2025-05-01"]),
    ]
    for rows, changed in steps:
        trips = trips_df(spark, rows)
        assert report_store.refresh_counts(trips, f"{scratch}/counts") == changed
        assert_same_rows(report_store.stored_reports(spark, f"{scratch}/counts"), duck_over(trips), report_store.TRIP_REPORTS_SQL)


def test_a_surge_is_unusual_and_doesnt_change_what_is_usual(spark):
    days = [T0 + dt.timedelta(days=d) for d in range(70)]
    rows = [trip(when=day, id=f"{day}{i}") for day in days for i in range(4)] + [trip(when=days[35], id=str(i)) for i in range(40)]
    rows += [trip(when=dt.datetime(1970, 1, 1))]  # a clock that was set back
    judged = unusual_demand(clean_trips(trips_df(spark, rows)))
    assert judged.count() == 70 * 4 * 24
    [surge] = judged.where("unusual").collect()
    assert (surge.trip_date, surge.district_start, surge.hour, surge.trips, surge.usual, surge.spread) == (days[35].date(), 2, 18, 44, 4.0, 0.0)
    assert unusual_demand(clean_trips(trips_df(spark, []))).count() == 0


def test_an_arriving_taxi_can_leave_at_once(spark):
    there, here = (-73.80, 40.80), (-73.99, 40.75)
    rows = [trip(here, there, T0, "a"), trip(there, here, T0 + dt.timedelta(seconds=600), "b"), trip(there, here, T0 + dt.timedelta(seconds=599), "c")]
    got = {r.district: tuple(r)[2:] for r in district_taxis_needed(clean_trips(trips_df(spark, rows))).collect()}
    assert got == {2: (1, 2, 1), 1: (2, 1, 1)}


def test_cells_that_touch_are_one_spot():
    cells = {(0, 5), (1, 6), (2, 5), (2, 4), (9, 9), (11, 9)}
    assert joined_cells(cells) == {(0, 5): (0, 5), (1, 6): (0, 5), (2, 5): (0, 5), (2, 4): (0, 5), (9, 9): (9, 9), (11, 9): (11, 9)}
