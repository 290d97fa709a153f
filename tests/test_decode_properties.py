"""The feed decoder agrees with a plain-Python reading of the field rules on generated lines."""

import datetime as dt
import math
import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from taxilens.schema import FEED_SCHEMA
from taxilens.streaming.decode import decode_trips

EDGE = "".join(chr(c) for c in range(0x21)) + "".join(chr(c) for c in range(0x7F, 0xA0))


def _strip(text):
    return text.strip(EDGE)


def py_int(raw):
    t = _strip(raw)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_double(raw):
    t = _strip(raw)
    if re.fullmatch(r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)", t) or re.fullmatch(r"[+-]?infinity|nan", t, re.I):
        return float(t)
    return None


def py_timestamp(raw):
    t = _strip(raw)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?", t)
    if not m:
        return None
    micros = int((m.group(7) or ".0")[1:7].ljust(6, "0"))
    try:
        return dt.datetime(*map(int, m.groups()[:6]), micros)
    except ValueError:
        return None


def py_text(raw):
    return raw if raw != "" else None


PARSERS = [py_text, py_int, py_timestamp, py_timestamp, py_int, py_double, py_double, py_double, py_double, py_text, py_int]

# Made-up field values for the test, many of them malformed on purpose.
edge = st.sampled_from(["", " ", "\t", "\r", "\x00", "\x85"])
ints = st.one_of(st.integers(-(2**40), 2**40).map(str), st.sampled_from(["+7", "-0", "1.5", "1e3", "NA", "null", "-", "٣", "0x1F"]))
doubles = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.sampled_from(["1.", ".5", "+.5", "1e5", "-1E-3", "NaN", "-nan", "Infinity", "-INFINITY", "inf", "1.5d", "0x1p3", "1,5", "--1"]),
)
stamps = st.one_of(
    st.datetimes(min_value=dt.datetime(1969, 12, 31), max_value=dt.datetime(2026, 1, 1)).map(lambda d: d.isoformat(sep=st_sep(d))),
    st.sampled_from(["2025-02-30 10:00:00", "2025-01-01 24:00:00", "06-01-2025 18:05:00", "2025-01-01", "2025-01-01 10:00", "2025-01-01T10:00:00.1234567"]),
)


def st_sep(d):
    return "T" if d.microsecond % 2 else " "


def _field(kind):
    base = {"int": ints, "double": doubles, "ts": stamps, "text": st.text(max_size=8).map(lambda s: s.replace(",", ";"))}[kind]
    return st.tuples(edge, base, edge).map(lambda t: "".join(t))


KINDS = ["text", "int", "ts", "ts", "int", "double", "double", "double", "double", "text", "int"]
lines = st.lists(st.tuples(*[_field(k) for k in KINDS]), min_size=1, max_size=15)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=40, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(lines)
def test_decoder_matches_field_rules(spark, rows):
    t = dt.datetime(2025, 1, 1)
    values = [",".join(r) for r in rows]
    df = spark.createDataFrame([(i, t, v) for i, v in enumerate(values)], FEED_SCHEMA)
    got = {r["seq"]: r for r in decode_trips(df).collect()}
    for i, row in enumerate(rows):
        fields = values[i].split(",")
        expect = [PARSERS[j](fields[j]) if j < len(fields) else None for j in range(11)]
        actual = list(got[i])[1:]
        diff = [(j, repr(fields[j]) if j < len(fields) else None, a, b) for j, (a, b) in enumerate(zip(actual, expect)) if not _same(a, b)]
        assert not diff, diff


HEADER = "id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration"


def py_reason(value):
    stripped = value.strip(" \t\n\v\f\r")
    if stripped == "":
        return "blank"
    if stripped == HEADER:
        return "header"
    fields = value.split(",")
    if len(fields) != 11:
        return "field_count"
    for j, parse in enumerate(PARSERS):
        if parse is not py_text and fields[j] != "" and parse(fields[j]) is None:
            return "bad_value"
    if fields[0] == "":
        return "missing_id"
    return None


# Made-up whole lines for the test: good, damaged, cut short, too long, blank and header.
whole_lines = st.one_of(
    st.tuples(*[_field(k) for k in KINDS]).map(",".join),
    st.tuples(*[_field(k) for k in KINDS[:6]]).map(",".join),
    st.tuples(*[_field(k) for k in KINDS], st.text(max_size=4)).map(",".join),
    st.sampled_from(["", "   ", "\t\r", "\x01\x02", "\x1f ", HEADER, " " + HEADER + "\r", HEADER.upper()]),
)


@settings(max_examples=25, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(whole_lines, min_size=1, max_size=20))
def test_quarantine_matches_rules(spark, values):
    from taxilens.streaming.decode import quarantine_reason

    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(i, t, v) for i, v in enumerate(values)], FEED_SCHEMA)
    got = {r["seq"]: r["reason"] for r in df.select("seq", quarantine_reason("value").alias("reason")).collect()}
    for i, v in enumerate(values):
        assert got[i] == py_reason(v), (v, got[i], py_reason(v))
