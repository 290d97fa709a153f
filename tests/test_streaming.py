"""Feed decoding and validation, and streaming jobs: stream equals batch, restarts count once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from taxilens.operators import reports
from taxilens.schema import FEED_SCHEMA, REQUEST_SCHEMA
from taxilens.sources.feed import read_feed_stream
from taxilens.streaming import jobs as sj
from taxilens.streaming.decode import HEADER_LINE, decode_trips, enrich, quarantine_reason

GOOD = "id1,2,2025-01-06 18:05:00,2025-01-06 18:15:00,3,-73.99,40.75,-73.95,40.78,N,600"

# Made-up feed lines for the tests, damaged on purpose.
LINES = [
    (1, HEADER_LINE),
    (2, GOOD),
    (3, "id2,1,2025-01-06T18:05:00.123,2025-01-06 18:15:00, 3 ,-73.99,40.75,-73.95,40.78,N,600\r"),
    (4, "id3,1,2025-01-06 18:05:00"),
    (5, GOOD + ",extra"),
    (6, "id4,NA,2025-01-06 18:05:00,2025-01-06 18:15:00,3,-73.99,40.75,-73.95,40.78,N,600"),
    (7, "   "),
    (8, ""),
    (9, ",1,2025-01-06 18:05:00,2025-01-06 18:15:00,3,-73.99,40.75,-73.95,40.78,N,600"),
    (10, "id5,1,06-01-2025 18:05:00,2025-01-06 18:15:00,3,-73.99,40.75,-73.95,40.78,N,600"),
    (11, "id6,1,2025-01-06 18:05:00,,3,NaN,40.75,-73.95,Infinity,N,"),
    (12, "id7,٣,2025-01-06 18:05:00,2025-01-06 18:15:00,3,-73.99,40.75,-73.95,40.78, N ,1e3"),
    (13, "id8,1,2025-01-06 18:05:00,2025-01-06 18:15:00,3,0x10,40.75,-73.95,40.78,N,600"),
    (14, "id9,99999999999,2025-01-06 18:05:00,2025-01-06 18:15:00,3,-73.99,40.75,-73.95,40.78,N,600"),
]


def _lines(spark, rows=LINES):
    t = dt.datetime(2025, 1, 7)
    return spark.createDataFrame([(s, t, v) for s, v in rows], FEED_SCHEMA)


def test_decode_never_fails_and_nulls_bad_fields(spark):
    got = {r["seq"]: r for r in decode_trips(_lines(spark)).collect()}
    assert len(got) == len(LINES)
    assert got[1]["id"] == "id" and got[1]["vendor_id"] is None and got[1]["pickup_datetime"] is None
    assert got[2]["vendor_id"] == 2 and got[2]["trip_duration"] == 600
    assert got[3]["pickup_datetime"] == dt.datetime(2025, 1, 6, 18, 5, 0, 123000)
    assert got[3]["passenger_count"] == 3 and got[3]["trip_duration"] == 600
    assert got[4]["dropoff_datetime"] is None and got[4]["trip_duration"] is None
    assert got[5]["trip_duration"] == 600
    assert got[6]["vendor_id"] is None and got[6]["passenger_count"] == 3
    assert got[8]["id"] is None
    assert got[9]["id"] is None
    assert got[10]["pickup_datetime"] is None
    assert str(got[11]["pickup_longitude"]) == "nan" and got[11]["dropoff_latitude"] == float("inf")
    assert got[11]["dropoff_datetime"] is None and got[11]["trip_duration"] is None
    assert got[12]["vendor_id"] is None and got[12]["store_and_fwd_flag"] == " N " and got[12]["trip_duration"] is None
    assert got[13]["pickup_longitude"] is None
    assert got[14]["vendor_id"] is None


def test_quarantine_reasons(spark):
    got = {r["seq"]: r["reason"] for r in _lines(spark).select("seq", quarantine_reason("value").alias("reason")).collect()}
    assert got == {
        1: "header", 2: None, 3: None, 4: "field_count", 5: "field_count", 6: "bad_value",
        7: "blank", 8: "blank", 9: "missing_id", 10: "bad_value", 11: None, 12: "bad_value",
        13: "bad_value", 14: "bad_value",
    }


def test_enrich_distance_is_unrounded_and_null_on_nan(spark):
    got = {r["seq"]: r for r in enrich(decode_trips(_lines(spark))).collect()}
    assert got[2]["distance_km"] == pytest.approx(4.7408, abs=1e-3) and got[2]["distance_km"] != round(got[2]["distance_km"], 3)
    assert got[11]["distance_km"] is None
    assert got[2]["hour"] == 18 and got[2]["day_of_year"] == 6


def _feed_files(spark, folder, parts):
    """Write each part as one Parquet file directly inside ``folder``."""
    staging = folder + "_staging"
    for i, rows in enumerate(parts):
        _lines(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{staging}/{i}")
        [name] = [n for n in os.listdir(f"{staging}/{i}") if n.endswith(".parquet")]
        os.makedirs(folder, exist_ok=True)
        os.replace(f"{staging}/{i}/{name}", f"{folder}/part-{i:04d}.parquet")


def test_running_counts_survive_restart(spark, scratch):
    feed = f"{scratch}/feed"
    half = len(LINES) // 2
    _feed_files(spark, feed, [LINES[:3], LINES[3:half]])
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    sj.await_completion(sj.start_hourly_counts(read_feed_stream(spark, feed, 1), out, ck))
    first = {r["hour"]: r["trips"] for r in sj.read_latest(spark, out).collect()}
    assert sum(first.values()) == half
    # More files arrive (a repeated line, a week-old line) while the job is stopped.
    old = "id10,1,2024-12-30 03:00:00,2024-12-30 03:10:00,1,-73.99,40.75,-73.95,40.78,N,600"
    _feed_files(spark, feed, [LINES[:3], LINES[3:half], LINES[half:], [(100, GOOD), (101, old)]])
    sj.await_completion(sj.start_hourly_counts(read_feed_stream(spark, feed, 1), out, ck))
    final = {r["hour"]: r["trips"] for r in sj.read_latest(spark, out).collect()}
    batch = {r["hour"]: r["trips"] for r in reports.hourly_counts(enrich(decode_trips(_lines(spark, LINES + [(100, GOOD), (101, old)])))).collect()}
    assert final == batch
    assert sum(final.values()) == len(LINES) + 2


def test_landing_and_quarantine_exactly_once_across_restarts(spark, scratch):
    feed = f"{scratch}/feed"
    _feed_files(spark, feed, [LINES[:5]])
    land, land_ck = f"{scratch}/land", f"{scratch}/land_ck"
    q, q_ck = f"{scratch}/q", f"{scratch}/q_ck"
    sj.await_completion(sj.start_feed_landing(read_feed_stream(spark, feed, 1), land, land_ck))
    sj.await_completion(sj.start_quarantine(read_feed_stream(spark, feed, 1), q, q_ck))
    _feed_files(spark, feed, [LINES[:5], LINES[5:]])
    for _ in range(2):
        sj.await_completion(sj.start_feed_landing(read_feed_stream(spark, feed, 1), land, land_ck))
        sj.await_completion(sj.start_quarantine(read_feed_stream(spark, feed, 1), q, q_ck))
    landed = sorted(r["seq"] for r in sj.read_landed_feed(spark, land).collect())
    bad = sorted(r["seq"] for r in sj.read_quarantine(spark, q).collect())
    good = sorted(r["seq"] for r in sj.read_quarantine(spark, q, "trips").collect())
    assert landed == good == [2, 3, 11]
    assert sorted(landed + bad) == [s for s, _ in LINES]
    assert sorted(os.listdir(land)) == ["_spark_metadata", "pickup_month=1"]


def test_peaks_and_top_points_over_several_triggers(spark, scratch):
    feed = f"{scratch}/feed"
    more = [(200 + i, GOOD) for i in range(5)]
    _feed_files(spark, feed, [LINES[:4], LINES[4:9], LINES[9:], more])
    out, ck = f"{scratch}/peak", f"{scratch}/peak_ck"
    sj.await_completion(sj.start_peak_count(read_feed_stream(spark, feed, 1), out, ck))
    history = [r["peak_trips"] for r in sj.read_peak_history(spark, out).orderBy("trigger").collect()]
    assert len(history) == 4 and history == sorted(history) and history[-1] == 7
    top_out, top_ck = f"{scratch}/top", f"{scratch}/top_ck"
    sj.await_completion(sj.start_top_pickup_points(read_feed_stream(spark, feed, 1), top_out, top_ck, capacity=3))
    top = sj.top_points(sj.read_latest(spark, top_out), 1).collect()
    assert (top[0]["pickup_longitude"], top[0]["pickup_latitude"]) == (-73.99, 40.75)


def test_late_lines_are_judged_alike_in_any_files(spark, scratch):
    row = "id{n},1,2025-01-06 {t},2025-01-06 {t},1,-73.99,40.75,-73.95,40.78,N,600"
    # Pickup and time of receipt: in time, late, exactly at the limit, and picked up after receipt.
    times = [("10:05:00", "10:06:00"), ("20:05:00", "20:30:00"), ("10:45:00", "21:00:00"), ("19:30:00", "21:30:00"), ("21:00:00", "21:31:00"), ("23:50:00", "21:32:00")]
    lines = [(n, dt.datetime.fromisoformat(f"2025-01-06 {got}"), row.format(n=n, t=t)) for n, (t, got) in enumerate(times)]
    results = []
    for name, parts in (("one", [lines]), ("many", [[line] for line in lines])):
        for i, part in enumerate(parts):
            spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/{name}/{i}")
        feed = read_feed_stream(spark, f"{scratch}/{name}/*", 1)
        sj.await_completion(sj.start_watermarked_hourly_counts(feed, f"{scratch}/{name}_out", f"{scratch}/{name}_ck", delay="2 hours"))
        results.append({r["window_start"].hour: r["trips"] for r in sj.read_latest(spark, f"{scratch}/{name}_out").collect()})
    assert results == [{10: 1, 19: 1, 20: 1, 21: 1}] * 2


def test_half_written_snapshot_is_skipped(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/live/batch_id=4")
    os.makedirs(f"{scratch}/live/batch_id=5/_temporary")
    assert sj.read_latest(spark, f"{scratch}/live").count() == 3


def test_lookup_answers_restart_with_their_requests(spark, scratch):
    # Made-up requests: one that can be answered and thousands for hours that do not exist.
    asked = [(1, dt.datetime(2025, 1, 6), -73.99, 40.75, 18)] + [(n, dt.datetime(2025, 1, 6), -73.99, 40.75, n) for n in range(24, 3000)]
    requests = spark.createDataFrame(asked, REQUEST_SCHEMA)
    feed, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    for parts in ([[(1, GOOD)]], [[(1, GOOD)], [(2, GOOD), (3, GOOD)]]):
        _feed_files(spark, feed, parts)
        lines = read_feed_stream(spark, feed, 1)
        sj.await_completion(sj.start_lookup_request_counts(lines, requests, out, ck, requests_table=f"{scratch}/requests"))
    answers = {r["request_id"]: r["trips"] for r in sj.read_latest(spark, out).collect()}
    assert answers[1] == 3 and len(answers) == len(asked) and {answers[n] for n in range(24, 3000)} == {0}


def test_peak_of_an_empty_feed(spark, scratch):
    os.makedirs(f"{scratch}/nothing")
    sj.await_completion(sj.start_peak_count(read_feed_stream(spark, f"{scratch}/nothing"), f"{scratch}/p", f"{scratch}/p_ck"))
    assert sj.read_peak_history(spark, f"{scratch}/p").count() == 0


def test_plain_text_stream_decodes(spark, scratch):
    folder = f"{scratch}/text"
    os.makedirs(folder)
    with open(f"{folder}/lines.txt", "w") as fh:
        fh.write("\n".join(v for _, v in LINES[1:3]) + "\n")
    from taxilens.sources.feed import read_text_stream

    out, ck = f"{scratch}/out", f"{scratch}/ck"
    sj.await_completion(sj.start_decode(read_text_stream(spark, folder), out, ck))
    got = sorted(r["id"] for r in spark.read.parquet(out).collect())
    assert got == ["id1", "id2"]


def test_versioned_outputs_keep_two_newest(spark, scratch):
    feed = f"{scratch}/feed"
    _feed_files(spark, feed, [LINES[:3], LINES[3:6], LINES[6:9], LINES[9:]])
    out, ck = f"{scratch}/top", f"{scratch}/top_ck"
    sj.await_completion(sj.start_top_pickup_points(read_feed_stream(spark, feed, 1), out, ck))
    assert sorted(os.listdir(out)) == ["batch_id=2", "batch_id=3"]


def test_live_filter_uses_unrounded_distance(spark):
    from taxilens.operators.cleaning import clean_trips

    lat2 = 40.75 + 0.9997 / 111.18957696
    # Made-up line for the test: 0.9997 km, ten minutes, three passengers.
    line = f"idx,1,2025-01-06 18:05:00,2025-01-06 18:15:00,3,-73.99,40.75,-73.99,{lat2!r},N,600"
    decoded = decode_trips(_lines(spark, [(1, line)]))
    assert reports.long_group_trips(enrich(decoded)).count() == 0
    assert reports.long_group_trips(clean_trips(decoded)).count() == 1


def _rows_for_restart():
    line = "id{n},{v},2025-01-0{d} {h:02d}:05:00,2025-01-0{d} {h:02d}:15:00,2,-73.99,40.75,-73.95,40.78,N,600"
    # Made-up feed lines for the test: repeated ids, two vendors, three days, several hours.
    specs = [(n % 7, 1 + n % 2, 1 + n % 3, 6 + n % 4) for n in range(40)]
    return [(i, line.format(n=n, v=v, d=d, h=h)) for i, (n, v, d, h) in enumerate(specs)]


def test_distinct_ids_and_peaks_survive_restart(spark, scratch):
    rows = _rows_for_restart()
    feed = f"{scratch}/feed"
    _feed_files(spark, feed, [rows[:15]])
    runs = {
        "distinct": (sj.start_distinct_trips_approx, f"{scratch}/d", f"{scratch}/d_ck"),
        "peaks": (sj.start_vendor_peak_hours, f"{scratch}/p", f"{scratch}/p_ck"),
    }
    for start, out, ck in runs.values():
        sj.await_completion(start(read_feed_stream(spark, feed, 1), out, ck))
    _feed_files(spark, feed, [rows[:15], rows[15:30], rows[30:]])
    for start, out, ck in runs.values():
        sj.await_completion(start(read_feed_stream(spark, feed, 1), out, ck))
    batch = enrich(decode_trips(_lines(spark, rows)))
    exact = {r[0]: r[1] for r in batch.groupBy("hour").agg(F.countDistinct("id")).collect()}
    got = {r["hour"]: r["distinct_ids"] for r in sj.read_latest(spark, runs["distinct"][1]).collect()}
    assert got == exact
    expected = {(r["vendor_id"], r["day_of_year"]): (r["hour"], r["trips"]) for r in reports.peak_hours(reports.vendor_day_hour_counts(batch)).collect()}
    peaks = {(r["vendor_id"], r["day_of_year"]): (r["hour"], r["trips"]) for r in sj.read_latest(spark, runs["peaks"][1]).collect()}
    assert peaks == expected


def test_jobs_over_an_empty_feed_give_empty_tables(spark, scratch):
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    out = f"{scratch}/out"
    for i, start in enumerate((sj.start_decode, sj.start_quarantine, sj.start_feed_landing, sj.start_hourly_counts)):
        sj.await_completion(start(read_feed_stream(spark, feed), f"{out}{i}", f"{scratch}/ck{i}"))
    assert sj._read_or_empty(spark, f"{out}0", "seq bigint").count() == 0
    assert sj.read_quarantine(spark, f"{out}1").columns == ["seq", "value", "reason"]
    assert sj.read_quarantine(spark, f"{out}1").count() == 0
    assert sj.read_landed_feed(spark, f"{out}2").count() == 0
    assert sj.read_latest(spark, f"{out}3") is None


def test_generic_sink_appends_decoded_lines(spark, scratch):
    feed = f"{scratch}/feed"
    _feed_files(spark, feed, [LINES[:4], LINES[4:]])
    out = f"{scratch}/out"
    query = sj.start_sink(decode_trips(read_feed_stream(spark, feed, 1)), "append", "parquet", f"{scratch}/ck", path=out)
    sj.await_completion(query)
    assert spark.read.parquet(out).count() == len(LINES)


def test_board_agrees_with_the_single_reports_across_a_restart(spark, scratch):
    feed, out, ck = f"{scratch}/feed", f"{scratch}/board", f"{scratch}/board_ck"
    for parts in ([LINES[:5]], [LINES[:5], LINES[5:], [(90, GOOD)]]):
        _feed_files(spark, feed, parts)
        sj.await_completion(sj.start_trip_board(read_feed_stream(spark, feed, 1), out, ck))
    board = {}
    for r in sj.read_latest(spark, out).collect():
        board.setdefault(r.report, {})[(r.day_of_year, r.vendor_id, r.hour)] = r.trips
    lines = enrich(decode_trips(_lines(spark, [*LINES, (90, GOOD)])))
    days = {tuple(r)[:3]: r.trips for r in reports.vendor_day_hour_counts(lines).collect()}
    assert board["day_vendor_hour"] == days and board["peak"] == {(None,) * 3: max(days.values())}
    assert board["hour"] == {(None, None, r.hour): r.trips for r in reports.hourly_counts(lines).collect()}
    assert sum(board["hour_vendor"].values()) == len(LINES) + 1
    assert board["long_group"] == {(None,) * 3: reports.long_group_trips(lines).count()}


def test_current_trips_keep_corrections_and_ignore_lines_sent_again(spark, scratch):
    first, corrected = GOOD, GOOD.replace(",600", ",700")
    other = GOOD.replace(GOOD.split(",")[0], "other", 1)
    parts = [[(1, HEADER_LINE), (2, first), (3, other)], [(4, corrected), (5, "broken")], [(6, first), (7, other), (8, corrected)]]
    now, ck = f"{scratch}/now", f"{scratch}/now_ck"
    for known in (1, 3):  # stopped after the first file, then started again
        _feed_files(spark, f"{scratch}/feed", parts[:known])
        sj.await_completion(sj.start_current_trips(read_feed_stream(spark, f"{scratch}/feed", 1), now, ck))
    got = {r.id: (r.seq, r.trip_duration) for r in sj.read_current_trips(spark, now).collect()}
    assert got == {GOOD.split(",")[0]: (4, 700), "other": (3, 600)}
    written = spark.read.parquet(now)
    assert sorted(r.seq for r in written.collect()) == [2, 3, 4]  # only trips that changed


def test_late_lines_join_busy_periods_across_a_restart(spark, scratch):
    # Made-up feed lines: trips at one point, given as id and minutes after noon.
    line = lambda name, minute: GOOD.replace("id1", name, 1).replace("2025-01-06 18:05:00", str(dt.datetime(2025, 1, 6, 12) + dt.timedelta(minutes=minute)), 1)
    parts = [
        [(1, line("a", 0)), (2, line("b", 30)), (3, line("c", 100)), (4, line("d", 125)), (5, line("alone", 300)), (6, line("alone", 310))],
        [(7, line("a", 0)), (8, line("e", 60))],  # e follows b
        [(9, line("f", 80)), (10, "broken"), (11, line("b", 70))],  # f fills the gap
    ]
    output, ck, found = f"{scratch}/busy", f"{scratch}/busy_ck", []
    for known in (1, 2, 3):  # stopped after each file, then started again
        _feed_files(spark, f"{scratch}/feed", parts[:known])
        sj.await_completion(sj.start_busy_periods(read_feed_stream(spark, f"{scratch}/feed", 1), output, ck))
        minutes = lambda t: int((t - dt.datetime(2025, 1, 6, 12)).total_seconds() / 60)
        found.append(sorted((minutes(r.period_start), minutes(r.period_end), r.trips) for r in sj.read_latest(spark, f"{output}/periods").collect()))
    assert found == [[(0, 30, 2), (100, 125, 2)], [(0, 60, 3), (100, 125, 2)], [(0, 125, 6)]]
