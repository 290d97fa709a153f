"""Clean trips and trip geometry for SQL users.

Registers the clean trips as a view and three SQL functions written in SQL
itself, so the optimizer inlines them as native expressions:

* ``quadrant(longitude, latitude)``: district 1 to 4 of a point;
* ``great_circle_km(lat1, lon1, lat2, lon2)``: unrounded trip distance;
* ``whole_km(x)``: ``x`` truncated toward zero to a BIGINT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators.cleaning import with_clean_sql
from taxilens.schema import KM_PER_DEGREE, NYC, BoundingBox


def function_definitions(box: BoundingBox = NYC) -> list[str]:
    """CREATE TEMPORARY FUNCTION statements for the three trip functions."""
    return [
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION quadrant(longitude DOUBLE, latitude DOUBLE)
        RETURNS INT
        RETURN CASE
            WHEN longitude IS NULL OR latitude IS NULL OR isnan(longitude) OR isnan(latitude) THEN NULL
            WHEN longitude > {box.mid_longitude!r} AND latitude > {box.mid_latitude!r} THEN 1
            WHEN latitude > {box.mid_latitude!r} THEN 2
            WHEN longitude > {box.mid_longitude!r} THEN 3
            ELSE 4
        END
        """,
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION great_circle_km(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
        RETURNS DOUBLE
        RETURN CASE
            WHEN lat1 IS NULL OR lon1 IS NULL OR lat2 IS NULL OR lon2 IS NULL
              OR isnan(lat1) OR isnan(lon1) OR isnan(lat2) OR isnan(lon2) THEN NULL
            WHEN lat1 = lat2 AND lon1 = lon2 THEN 0.0D
            ELSE {KM_PER_DEGREE!r}D * degrees(acos(least(greatest(
                sin(radians(lat1)) * sin(radians(lat2))
                + cos(radians(lat1)) * cos(radians(lat2)) * cos(radians(lon1 - lon2)),
                -1.0D), 1.0D)))
        END
        """,
        """
        CREATE OR REPLACE TEMPORARY FUNCTION whole_km(x DOUBLE)
        RETURNS BIGINT
        RETURN TRY_CAST(x AS BIGINT)
        """,
    ]


def register_trip_sql(spark: SparkSession, clean: DataFrame, view: str = "clean_trips", box: BoundingBox = NYC) -> None:
    """Register ``clean`` as a temporary view and the three trip functions."""
    clean.createOrReplaceTempView(view)
    for statement in function_definitions(box):
        spark.sql(statement)


# Mean whole-kilometre distance per start district, in Spark SQL over the registered view.
DISTRICT_WHOLE_KM_SQL = """
SELECT district_start, avg(whole_km(distance_km)) AS avg_whole_km
FROM {view}
GROUP BY district_start
"""


def district_whole_km(spark: SparkSession, clean: DataFrame, view: str = "clean_trips") -> DataFrame:
    """Register the SQL surface and answer the mean whole-km distance per start district in SQL."""
    register_trip_sql(spark, clean, view)
    return spark.sql(DISTRICT_WHOLE_KM_SQL.format(view=view))

# DuckDB reference SQL for the same answer, over a view ``taxi_trips``.
DISTRICT_WHOLE_KM_DUCKDB_SQL = with_clean_sql(
    "SELECT district_start, avg(trunc(distance_km)) AS avg_whole_km FROM clean GROUP BY ALL"
)
