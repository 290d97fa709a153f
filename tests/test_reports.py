"""Menu reports and their companions on hand-made rows: ties, gaps, nulls and empty input."""

import datetime as dt

from rows import trip, trips_df
from taxilens.operators import quality, reports
from taxilens.operators.cleaning import clean_trips
from taxilens.plans import jobs
from taxilens.sources.tables import read_trips

D = dt.datetime


def _clean(spark, rows):
    return clean_trips(trips_df(spark, rows))


def test_day_of_month_merges_months(spark):
    clean = _clean(spark, [trip(when=D(2025, 1, 5, 9), id="a"), trip(when=D(2025, 2, 5, 9), id="b")])
    rows = reports.daily_district_counts(clean).collect()
    assert [(r["day"], r["district_start"], r["trips"]) for r in rows] == [(5, 2, 2)]


def test_daily_district_counts_order_nulls_first(spark):
    clean = _clean(spark, [trip(when=None, id="n"), trip(when=D(2025, 1, 2, 9)), trip(when=D(2025, 1, 1, 9), pickup=(-73.9, 40.75))])
    rows = [(r["day"], r["district_start"]) for r in reports.daily_district_counts(clean).collect()]
    assert rows == [(None, 2), (1, 1), (2, 2)]


def test_average_distance_whole_and_exact(spark):
    # 0.9 km and 1.9 km trips north of the midline, plus a trip with null duration.
    base = (-73.99, 40.75)
    rows = [
        trip(pickup=base, dropoff=(-73.99, 40.75 + 0.9 / 111.18957696), id="a"),
        trip(pickup=base, dropoff=(-73.99, 40.75 + 1.9 / 111.18957696), id="b", duration=None),
    ]
    out = reports.district_avg_distance(_clean(spark, rows)).collect()[0]
    assert out["avg_whole_km"] == 0.5
    assert abs(out["avg_km"] - 1.4) < 1e-9
    dur = reports.district_avg_duration(_clean(spark, rows)).collect()[0]
    assert dur["avg_duration_s"] == 600


def test_top_district_uses_whole_km_and_breaks_ties_low(spark):
    lat = 40.75
    def km(d):
        return d / 111.18957696
    rows = [
        trip(pickup=(-73.90, lat), dropoff=(-73.90, lat + km(1.9)), id="d1a"),
        trip(pickup=(-73.90, lat), dropoff=(-73.90, lat + km(1.9)), id="d1b"),
        trip(pickup=(-73.99, lat), dropoff=(-73.99, lat + km(1.0)), id="d2a"),
        trip(pickup=(-73.99, lat), dropoff=(-73.99, lat + km(2.0)), id="d2b"),
    ]
    clean = _clean(spark, rows)
    assert [r[0] for r in reports.top_district_by_distance(clean).collect()] == [2]
    assert [r[0] for r in reports.top_district_by_distance(clean, exact=True).collect()] == [1]
    assert reports.top_district_by_duration(clean.limit(0)).count() == 0
    assert [r[0] for r in reports.top_district_by_duration(clean).collect()] == [1]


def test_long_group_trips_thresholds(spark):
    lat = 40.75
    def km(d):
        return d / 111.18957696
    rows = [
        trip(dropoff=(-73.99, lat + km(1.0)), pickup=(-73.99, lat), duration=600, passengers=3, id="keep"),
        trip(dropoff=(-73.99, lat + km(0.999)), pickup=(-73.99, lat), duration=600, passengers=3, id="short"),
        trip(dropoff=(-73.99, lat + km(1.0)), pickup=(-73.99, lat), duration=599, passengers=3, id="quick"),
        trip(dropoff=(-73.99, lat + km(1.0)), pickup=(-73.99, lat), duration=600, passengers=2, id="pair"),
        trip(dropoff=(-73.99, lat + km(1.0)), pickup=(-73.99, lat), duration=600, passengers=None, id="null"),
        trip(dropoff=(-73.99, lat + km(0.9997)), pickup=(-73.99, lat), duration=600, passengers=3, id="rounds up"),
    ]
    kept = {r["id"] for r in reports.long_group_trips(_clean(spark, rows)).collect()}
    assert kept == {"keep", "rounds up"}


def test_point_hour_count_is_one_row(spark):
    clean = _clean(spark, [trip(when=D(2025, 1, 1, 18), id="a"), trip(when=D(2025, 3, 1, 18, 59), id="b")])
    assert reports.count_at(clean, -73.99, 40.75, 18).collect()[0]["trips"] == 2
    assert reports.count_at(clean, -73.99, 40.75, 25).collect()[0]["trips"] == 0
    assert reports.count_at(clean.limit(0), -73.99, 40.75, 18).collect()[0]["trips"] == 0
    assert reports.count_at(clean, -10.0, 60.0, 18).collect()[0]["trips"] == 0
    assert reports.trips_at(clean, -73.99, 40.75, 18).count() == 2


def test_weekend_counts_keep_sunday_and_saturday(spark):
    days = [D(2024, 1, 5, 8), D(2024, 1, 6, 8), D(2024, 1, 7, 8), D(2024, 1, 7, 9)]
    clean = _clean(spark, [trip(when=w, id=str(i)) for i, w in enumerate(days)])
    got = [(r["day_of_week"], r["hour"], r["trips"]) for r in reports.weekend_hourly_counts(clean).collect()]
    assert got == [(1, 8, 1), (1, 9, 1), (7, 8, 1)]


def test_peak_hours_ties_gaps_and_all_vendors(spark):
    rows = [
        trip(vendor=2, when=D(2025, 1, 2, 10), id="v2d2"),
        trip(vendor=1, when=D(2025, 1, 3, 17), id="a"),
        trip(vendor=1, when=D(2025, 1, 3, 8), id="b"),
        trip(vendor=3, when=D(2025, 1, 4, 6), id="c"),
        trip(vendor=3, when=D(2025, 1, 4, 7), id="d"),
        trip(vendor=3, when=D(2025, 1, 4, 7), id="e"),
        trip(vendor=None, when=D(2025, 1, 4, 7), id="f"),
        trip(vendor=1, when=D(2025, 1, 9, 7), id="outside range"),
    ]
    got = {(r["vendor_id"], r["day_of_year"]): (r["hour"], r["trips"]) for r in reports.vendor_peak_hours(_clean(spark, rows)).collect()}
    assert got == {(2, 2): (10, 1), (1, 3): (8, 1), (3, 4): (7, 2)}
    all_days = reports.vendor_peak_hours(_clean(spark, rows), None).collect()
    assert len(all_days) == 4


def test_windows_do_not_depend_on_time_zone(spark):
    rows = [trip(when=D(2025, 1, 1, 23, 59, 59), id="late"), trip(when=D(2025, 1, 2, 0, 0, 0), id="early")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            w = sorted((r["window_start"], r["window_end"], r["trips"]) for r in reports.window_counts(_clean(spark, rows)).collect())
            assert w == [(D(2025, 1, 1), D(2025, 1, 2), 1), (D(2025, 1, 2), D(2025, 1, 3), 1)]
            t = sorted(tuple(r) for r in reports.time_of_day_counts(_clean(spark, rows)).collect())
            assert t == [(0, 3600, 1), (82800, 86400, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_top_pickup_points_rank_and_ties(spark):
    rows = [trip(pickup=(-73.99, 40.75), id=str(i)) for i in range(3)]
    rows += [trip(pickup=(-73.98, 40.76), id="x"), trip(pickup=(-73.97, 40.76), id="y")]
    got = [(r["rank"], r["pickup_longitude"], r["trips"]) for r in reports.top_pickup_points(_clean(spark, rows), 2).collect()]
    assert got == [(1, -73.99, 3), (2, -73.98, 1)]


def test_duplicate_report_counts_versions(spark):
    nan = float("nan")
    rows = [
        trip(id="same"), trip(id="same"),
        trip(id="changed", duration=600), trip(id="changed", duration=700), trip(id="changed", duration=700),
        trip(id="nan", pickup=(nan, 40.0)), trip(id="nan", pickup=(nan, 40.0)),
        trip(id="nulls", passengers=None), trip(id="nulls", passengers=None),
        trip(id="once"),
    ]
    got = {r["id"]: (r["copies"], r["versions"]) for r in quality.duplicate_trip_report(trips_df(spark, rows)).collect()}
    assert got == {"same": (2, 1), "changed": (3, 2), "nan": (2, 1), "nulls": (2, 1)}


def test_menu_reports_match_the_report_functions(spark, data_root):
    from taxilens.plans import jobs
    from taxilens.plans.menu import REPORTS, run_menu_report

    clean = jobs.clean(spark, f"{data_root}/sf0.001")
    direct = {
        1: reports.daily_district_counts(clean),
        2: reports.district_summary(clean),
        3: reports.long_group_trips(clean).select("distance_km", "trip_duration", "passenger_count"),
        4: reports.hourly_counts(clean),
        5: reports.trips_at(clean, -73.99, 40.75, 18),
        6: reports.vendor_day_hour_counts(clean),
        7: reports.weekend_hourly_counts(clean),
        8: reports.vendor_peak_hours(clean, (1, 7)),
    }
    for number in REPORTS:
        got = sorted((tuple(r) for r in run_menu_report(clean, number).collect()), key=repr)
        assert got == sorted((tuple(r) for r in direct[number].collect()), key=repr), number


def test_menu_command_line_prints_a_report(spark, data_root, capsys):
    from taxilens.plans.menu import main

    main(["--trips", f"{data_root}/sf0.001/taxi_trips.parquet", "--report", "4"])
    assert "trips" in capsys.readouterr().out


def test_menu_answers_all_reports_from_a_landed_table(spark, data_root, scratch, capsys):
    from taxilens.plans.landing import land_trips
    from taxilens.plans.menu import REPORTS, main
    from taxilens.sources.tables import read_trips

    land_trips(read_trips(spark, f"{data_root}/sf0.001/taxi_trips.parquet"), f"{scratch}/landed")
    numbers = [str(n) for n in REPORTS]
    main(["--trips", f"{scratch}/landed", "--format", "landed", "--report", *numbers, "--min-passengers", "1", "--output", f"{scratch}/reports"])
    written = {n: spark.read.parquet(f"{scratch}/reports/report_{n}").count() for n in numbers}
    assert min(written.values()) > 0
    main(["--trips", f"{scratch}/landed", "--format", "landed", "--report", "6", "4"])
    assert len(capsys.readouterr().out.splitlines()) == written["6"] + written["4"] + 4


def test_flag_audit_normalizes_variants(spark):
    # Made-up flag values for the test, including junk.
    flags = ["N", "n", " N", "N ", "Y\r", "y", "0", None, "junk" * 50]
    got = {r["flag"]: (r["normalized"], r["rows"]) for r in quality.flag_audit(trips_df(spark, [trip(flag=f, id=str(i)) for i, f in enumerate(flags)])).collect()}
    assert got["n"] == ("N", 1) and got[" N"] == ("N", 1) and got["Y\r"] == ("Y", 1) and got["y"] == ("Y", 1)
    assert got["0"] == (None, 1) and got[None] == (None, 1) and got["junk" * 50] == (None, 1)


def test_duration_audit_outcomes(spark):
    base = D(2025, 1, 6, 10)
    rows = [
        trip(duration=None, id="missing"),
        trip(duration=-5, id="negative"),
        trip(duration=0, id="zero"),
        trip(duration=86_000, id="running"),
        trip(duration=600, id="ok"),
    ]
    odd = list(trip(duration=600, id="off"))
    odd[3] = base + dt.timedelta(seconds=900)
    odd[2] = base
    got = {r["outcome"]: r["rows"] for r in quality.duration_audit(trips_df(spark, rows + [tuple(odd)])).collect()}
    assert got == {"missing": 1, "negative": 1, "zero": 1, "meter_left_running": 1, "disagrees_with_times": 1, "ok": 1}


def test_speed_profile_weighs_by_time_and_skips_implausible(spark):
    lat = 40.75
    def km(d):
        return d / 111.18957696
    rows = [
        trip(pickup=(-73.99, lat), dropoff=(-73.99, lat + km(10)), duration=3600, id="slow"),
        trip(pickup=(-73.99, lat), dropoff=(-73.99, lat + km(10)), duration=1200, id="fast"),
        trip(pickup=(-73.99, lat), dropoff=(-73.99, lat + km(10)), duration=30, id="too short"),
        trip(pickup=(-73.99, lat), dropoff=(-73.99, lat + km(20)), duration=600, id="too fast"),
    ]
    got = reports.hourly_speed_profile(_clean(spark, rows)).collect()
    assert len(got) == 1 and got[0]["trips"] == 2
    assert abs(got[0]["mean_kmh"] - 20 * 3600 / 4800) < 1e-3


def test_trips_under_way_match_a_sweep(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [r for r in clean_trips(read_trips(spark, f"{folder}/taxi_trips.parquet")).collect() if r.pickup_datetime and r.dropoff_datetime]
    rows += [r for r in rows[:50]]  # repeated rows never count twice
    spans = {}
    for r in rows:
        if dt.timedelta(0) < r.dropoff_datetime - r.pickup_datetime <= dt.timedelta(hours=10):
            spans.setdefault(r.id, []).append((r.pickup_datetime, r.dropoff_datetime))
    moments = {t for s in spans.values() for a, _ in s for t in (a,)} | {b for s in spans.values() for _, b in s}
    moments |= {dt.datetime.combine(t.date(), dt.time()) for t in moments}
    want = {}
    for t in sorted(moments):
        n = sum(any(a <= t < b for a, b in s) for s in spans.values())
        if n > want.get(t.date(), (0, None))[0]:
            want[t.date()] = (n, t)
    got = {r.trip_date: (r.trips, r.peak_start) for r in jobs.run_peak_trips_under_way(spark, folder).collect()}
    assert got == want
