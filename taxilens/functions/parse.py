"""Strict, never-failing parsers for text fields of a trip feed line.

Each parser drops surrounding white space and control characters, then
accepts only one textual form and returns null for anything else. A
regular-expression guard decides what is accepted (``try_cast`` alone would
accept more); the cast then converts, turning out-of-range values into null
as well. Most fields carry no edge characters, so the field is first tried
as it is and only fields that fail are trimmed and tried again, which keeps
the common path to one match and one cast. Results do not depend on the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters dropped from both ends of a field: ASCII control characters and
# space (U+0000 to U+0020), DEL and the C1 control characters (U+007F to U+009F).
EDGE_CHARACTERS = "".join(chr(c) for c in range(0x00, 0x21)) + "".join(chr(c) for c in range(0x7F, 0xA0))
# The same characters as a regular-expression class.
_EDGE_CLASS = r"[\x00-\x20\x7F-\x9F]"

# Accepted forms, without anchors: an optional sign and ASCII digits; decimal
# or exponent notation with ASCII digits, an optionally signed Infinity, or
# NaN (the words in any case); yyyy-MM-dd, a space or T, HH:mm:ss and an
# optional fraction of a second.
INT_FORM = r"[+-]?[0-9]+"
DOUBLE_FORM = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:infinity))|(?i:nan)"
TIMESTAMP_FORM = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"


def _anchored(form: str, edges: bool = False) -> str:
    # \z is the very end of the text; $ would also match before a final line break.
    edge = f"{_EDGE_CLASS}*" if edges else ""
    return f"^{edge}({form}){edge}\\z"


def strip_edges(c: Column) -> Column:
    """Drop surrounding spaces, tabs, carriage returns and other control characters."""
    return F.trim(c, F.lit(EDGE_CHARACTERS))


def _guarded(c: Column, form: str, type_name: str) -> Column:
    return F.when(c.rlike(_anchored(form)), c.try_cast(type_name)).when(
        c.rlike(_anchored(form, edges=True)), strip_edges(c).try_cast(type_name)
    )


def parse_int(c: Column) -> Column:
    """Integer in range, or null."""
    return _guarded(c, INT_FORM, "int")


def parse_double(c: Column) -> Column:
    """Double in decimal or exponent notation, NaN or Infinity; otherwise null."""
    return _guarded(c, DOUBLE_FORM, "double")


def parse_timestamp(c: Column) -> Column:
    """Wall-clock timestamp without time zone, or null."""
    return _guarded(c, TIMESTAMP_FORM, "timestamp_ntz")


def non_empty(c: Column) -> Column:
    """Text kept exactly as given, with an empty string read as null."""
    return F.when(c != F.lit(""), c)
