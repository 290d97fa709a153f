"""Requests joined live with the feed: the same answers whichever stream runs ahead, with a state that stays small."""

import datetime as dt
import os

import pytest

from taxilens.schema import FEED_SCHEMA, REQUEST_SCHEMA
from taxilens.sources.feed import read_feed_stream, read_request_stream
from taxilens.streaming import jobs as sj
from taxilens.streaming.request_matches import read_requests_met, start_request_matches

DAYS, NOON = 8, dt.datetime(2025, 1, 6, 12)


def _at(day, minute):
    return NOON + dt.timedelta(days=day, minutes=minute)


def _line(name, pickup, longitude=-73.99):
    return f"{name},2,{pickup},{pickup},3,{longitude},40.75,-73.95,40.78,N,600"


def _day(day):
    """Made-up lines (received_at, value) and requests of one day; only a, b, late and slow meet the first request."""
    lines = [
        (_at(day, 1), _line(f"early{day}", _at(day, -1))),
        (_at(day, 2), _line(f"a{day}", _at(day, 0))),
        (_at(day, 3), _line(f"a{day}", _at(day, 0))),  # sent again
        (_at(day, 5), _line(f"b{day}", _at(day, 60))),  # a clock that runs ahead
        (_at(day, 70), _line(f"after{day}", _at(day, 61))),
        (_at(day, 71), _line(f"elsewhere{day}", _at(day, 30), -73.96)),
        (_at(day, 72), "broken"),
        (_at(day, 80), _line(f"old{day}", _at(day - 2, 10))),  # received too late
        (_at(day, 20), _line(f"slow{day - 1}", _at(day - 1, 30))),  # received almost a day later
        (_at(day, 91), _line(f"late{day}", _at(day, 30))),
    ]
    request = lambda n, minute, longitude=-73.99: (10 * day + n, _at(day, minute), longitude, 40.75, 5)
    return lines, [request(0, 0), request(0, 0), request(1, 200), request(2, 10, None)]


def _one_file(df, staging, target):
    df.coalesce(1).write.parquet(staging)
    [name] = [n for n in os.listdir(staging) if n.endswith(".parquet")]
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.replace(f"{staging}/{name}", target)


def _add_days(spark, folder, days, table):
    for day in days:
        lines, requests = _day(day)
        if table == "feed":
            df = spark.createDataFrame([(100 * day + i, *line) for i, line in enumerate(lines)], FEED_SCHEMA)
        else:
            df = spark.createDataFrame(requests, REQUEST_SCHEMA)
        _one_file(df, f"{folder}/staging/{table}{day}", f"{folder}/{table}/part-{day:04d}.parquet")


@pytest.fixture
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("ahead", ["feed", "requests", "neither"])
def test_answers_do_not_depend_on_the_stream_that_runs_ahead(spark, scratch, few_partitions, ahead):
    output, ck = f"{scratch}/met", f"{scratch}/ck"
    for known in (range(DAYS // 2), range(DAYS // 2, DAYS)):  # stopped half way, then started again
        for table in ("feed", "requests"):
            _add_days(spark, scratch, known, table)
        feed = read_feed_stream(spark, f"{scratch}/feed", 100 if ahead == "feed" else 1)
        requests = read_request_stream(spark, f"{scratch}/requests", 100 if ahead == "requests" else 1)
        query = start_request_matches(feed, requests, output, ck)
        sj.await_completion(query)
    got = {r.request_id: (r.district, r.trips, r.first_pickup) for r in read_requests_met(spark, output).collect()}
    expected = {}
    for day in range(DAYS):
        expected[10 * day] = (2, 4 if day < DAYS - 1 else 3, _at(day, 0))
        expected[10 * day + 1] = (2, 0, None)
        expected[10 * day + 2] = (None, None, None)
    assert got == expected
    # Both sides forget what can no longer match: of eight days' rows, fewer than five days' are left.
    [join] = [s for s in query.lastProgress["stateOperators"] if "Join" in s["operatorName"]]
    assert 0 < join["numRowsTotal"] < 5 * (8 + 3 * 7)
