"""Decoding, validation and enrichment of trip feed lines.

Pure Column expressions: they run the same on a static table of lines and
on a stream, never fail on a bad line, and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.calendar import calendar_parts
from taxilens.functions.geo import great_circle_km, is_missing
from taxilens.functions.parse import (
    non_empty,
    parse_double,
    parse_int,
    parse_timestamp,
    strip_edges,
)
from taxilens.schema import TRIP_COLUMNS, TRIP_SCHEMA

# A feed line holding the column names instead of a trip.
HEADER_LINE = ",".join(TRIP_COLUMNS)

_PARSERS = {
    "string": non_empty,
    "int": parse_int,
    "double": parse_double,
    "timestamp_ntz": parse_timestamp,
}


def _fields(value: Column) -> Column:
    # Split at every comma, keeping trailing empty fields.
    return F.split(value, ",", -1)


def decoded_fields(value: str | Column = "value") -> dict[str, Column]:
    """The 11 typed trip fields of a line, by position; a missing or bad field is null."""
    value = F.col(value) if isinstance(value, str) else value
    parts = _fields(value)
    return {
        f.name: _PARSERS[f.dataType.simpleString()](F.get(parts, i)).alias(f.name)
        for i, f in enumerate(TRIP_SCHEMA.fields)
    }


def decode_trips(
    lines: DataFrame, keep: tuple[str, ...] = ("seq",), reason: bool = False, isolate: bool = True
) -> DataFrame:
    """One row per line with the ``keep`` columns and the 11 decoded trip fields.

    ``keep`` names columns of ``lines`` to carry along (those absent are
    skipped, so a plain text stream with only ``value`` decodes too). With
    ``reason`` a ``reason`` column tells why a line is bad (null when good);
    it shares the parsing work of the fields in the same projection.

    Fields are parsed in one projection, where generated code computes each
    shared sub-expression once. With ``isolate`` the parsed row then passes
    a one-row ``inline`` generator: filters on decoded fields cannot be
    pushed below a generator, so a later fence, threshold or validity test
    reads the parsed values instead of re-parsing the line once per
    reference (tenfold slower otherwise). Jobs that only project or count
    should pass ``isolate=False``: then Catalyst prunes the fields they never
    use and parses only the rest.
    """
    columns = [F.col(k) for k in keep if k in lines.columns] + list(decoded_fields("value").values())
    if reason:
        columns.append(quarantine_reason("value").alias("reason"))
    parsed = lines.select(*columns)
    if not isolate:
        return parsed
    return parsed.select(F.inline(F.array(F.struct(*[F.col(c) for c in parsed.columns]))))


# White space around a whole line; other control characters are content.
WHITE_SPACE = " \t\n\v\f\r"


def quarantine_reason(value: str | Column = "value") -> Column:
    """Why a line is bad, or null for a good line.

    'header' for the column-name line, 'blank' for white space only,
    'field_count' unless there are exactly 11 fields, 'bad_value' when a
    non-empty numeric or time field does not parse, 'missing_id' when the id
    field is empty. The first matching reason wins.
    """
    value = F.col(value) if isinstance(value, str) else value
    parts = _fields(value)
    stripped = F.trim(value, F.lit(WHITE_SPACE))
    bad_value = F.lit(False)
    for i, f in enumerate(TRIP_SCHEMA.fields):
        if f.dataType.simpleString() == "string":
            continue
        raw = F.get(parts, i)
        parsed = _PARSERS[f.dataType.simpleString()](raw)
        bad_value = bad_value | ((raw != F.lit("")) & parsed.isNull())
    return (
        F.when(value.isNull() | (stripped == F.lit("")), F.lit("blank"))
        .when(stripped == F.lit(HEADER_LINE), F.lit("header"))
        .when(F.size(parts) != len(TRIP_COLUMNS), F.lit("field_count"))
        .when(bad_value, F.lit("bad_value"))
        .when(F.get(parts, 0) == F.lit(""), F.lit("missing_id"))
    )


def enrich(trips: DataFrame) -> DataFrame:
    """Add unrounded distance_km, hour and day_of_year to decoded trips.

    No fence or cleaning: distance is null when a coordinate is null or NaN.
    """
    parts = calendar_parts("pickup_datetime")
    return trips.withColumns(
        {
            "distance_km": great_circle_km(
                "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"
            ),
            "hour": parts["hour"],
            "day_of_year": parts["day_of_year"],
        }
    )


def pickup_is_known() -> Column:
    """Pickup longitude and latitude are both present and not NaN."""
    return ~(is_missing("pickup_longitude") | is_missing("pickup_latitude"))


# ---------------------------------------------------------------- DuckDB reference SQL
# Decoded feed lines in DuckDB's dialect over a view ``trip_feed``.

_STRIP = r"regexp_replace({f}, '^[\x00-\x20\x7f-\x{{9f}}]+|[\x00-\x20\x7f-\x{{9f}}]+$', '', 'g')"
_DUCK_PARSERS = {
    "int": "CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END",
    "double": "CASE WHEN regexp_full_match({t}, '([+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:infinity))|(?i:nan))') "
    "THEN TRY_CAST({t} AS DOUBLE) END",
    "timestamp_ntz": "CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?') "
    "THEN TRY_CAST({t} AS TIMESTAMP) END",
}


def _duck_field(i: int, type_name: str) -> str:
    raw = f"parts[{i + 1}]"
    if type_name == "string":
        return f"nullif({raw}, '')"
    t = _STRIP.format(f=raw)
    return _DUCK_PARSERS[type_name].format(t=t)


DECODED_FEED_SQL = (
    "SELECT seq, "
    + ", ".join(
        f"{_duck_field(i, f.dataType.simpleString())} AS {f.name}" for i, f in enumerate(TRIP_SCHEMA.fields)
    )
    + " FROM (SELECT seq, value, string_split(value, ',') AS parts FROM trip_feed)"
)

# Decoded lines with unrounded distance, hour and day of year.
ENRICHED_FEED_SQL = (
    "SELECT *, "
    + "CASE WHEN pickup_latitude IS NULL OR pickup_longitude IS NULL OR dropoff_latitude IS NULL OR dropoff_longitude IS NULL "
    "OR isnan(pickup_latitude) OR isnan(pickup_longitude) OR isnan(dropoff_latitude) OR isnan(dropoff_longitude) THEN NULL "
    "WHEN pickup_latitude = dropoff_latitude AND pickup_longitude = dropoff_longitude THEN 0.0::DOUBLE "
    "ELSE 111.18957696::DOUBLE * degrees(acos(least(1.0::DOUBLE, greatest(-1.0::DOUBLE, "
    "sin(radians(pickup_latitude)) * sin(radians(dropoff_latitude)) + cos(radians(pickup_latitude)) * "
    "cos(radians(dropoff_latitude)) * cos(radians(pickup_longitude - dropoff_longitude)))))) END AS distance_km, "
    "CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(dayofyear(pickup_datetime) AS INTEGER) AS day_of_year "
    f"FROM ({DECODED_FEED_SQL})"
)

# Bad lines with the first reason that applies.
QUARANTINE_SQL = (
    "SELECT seq, value, reason FROM (SELECT seq, value, CASE "
    f"WHEN value IS NULL OR {_STRIP.format(f='value')} = '' THEN 'blank' "
    f"WHEN {_STRIP.format(f='value')} = '{HEADER_LINE}' THEN 'header' "
    f"WHEN len(string_split(value, ',')) <> {len(TRIP_COLUMNS)} THEN 'field_count' "
    "WHEN "
    + " OR ".join(
        f"(parts[{i + 1}] <> '' AND ({_duck_field(i, f.dataType.simpleString())}) IS NULL)"
        for i, f in enumerate(TRIP_SCHEMA.fields)
        if f.dataType.simpleString() != "string"
    )
    + " THEN 'bad_value' "
    "WHEN parts[1] = '' THEN 'missing_id' END AS reason "
    "FROM (SELECT seq, value, string_split(value, ',') AS parts FROM trip_feed)) WHERE reason IS NOT NULL"
)
