"""Geometry expressions: fence test, district quadrant and great-circle distance.

All are native Column expressions, so they stay inside whole-stage code
generation and can be constant-folded when applied to literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxilens.schema import KM_PER_DEGREE, NYC, BoundingBox


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when a coordinate is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def in_box(lon, lat, box: BoundingBox = NYC) -> Column:
    """True when the point lies in the box, bounds inclusive.

    Null gives null (a filter drops it) and NaN compares above every number,
    so a null or NaN coordinate never passes.
    """
    lon, lat = _col(lon), _col(lat)
    return lat.between(box.min_latitude, box.max_latitude) & lon.between(
        box.min_longitude, box.max_longitude
    )


def quadrant(lon, lat, box: BoundingBox = NYC) -> Column:
    """District of a point: 1 north-east, 2 north-west, 3 south-east, 4 south-west.

    East and north are strict comparisons with the midpoint, so a point on a
    midline falls west or south. Null or NaN in either coordinate gives null.
    No fence test is applied: a point outside the box still gets a district.
    """
    lon, lat = _col(lon), _col(lat)
    east = lon > F.lit(box.mid_longitude)
    north = lat > F.lit(box.mid_latitude)
    return (
        F.when(is_missing(lon) | is_missing(lat), F.lit(None).cast("int"))
        .when(east & north, F.lit(1))
        .when(north, F.lit(2))
        .when(east, F.lit(3))
        .otherwise(F.lit(4))
    )


def great_circle_km(lat1, lon1, lat2, lon2, scale: int | None = None) -> Column:
    """Great-circle distance in km by the spherical law of cosines.

    Equal end points give exactly 0; the cosine is clamped to [-1, 1] so that
    rounding error never yields NaN. A null or NaN coordinate gives null.
    With ``scale`` the result is rounded half-even to that many decimals.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    cosine = F.sin(F.radians(lat1)) * F.sin(F.radians(lat2)) + F.cos(
        F.radians(lat1)
    ) * F.cos(F.radians(lat2)) * F.cos(F.radians(lon1 - lon2))
    clamped = F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))
    km = F.lit(KM_PER_DEGREE) * F.degrees(F.acos(clamped))
    if scale is not None:
        km = F.bround(km, scale)
    missing = is_missing(lat1) | is_missing(lon1) | is_missing(lat2) | is_missing(lon2)
    return (
        F.when(missing, F.lit(None).cast("double"))
        .when((lat1 == lat2) & (lon1 == lon2), F.lit(0.0))
        .otherwise(km)
    )
