"""Landing clean trips as a month-partitioned Parquet table, and reading it back.

Cleaning runs once at landing; the reports then read Parquet with column
pruning, pushed filters and partition pruning on ``month``.

The table at a location is one visible folder beside hidden ones (their names
begin with an underscore, which Spark's readers skip). A landing run writes a
hidden folder, then hides the table before it and shows its own, so any Parquet
reader pointed at the location finds each trip once, and never half a table.
Nothing is deleted: hidden tables stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.operators.cleaning import CLEAN_TRIPS_SQL, clean_trips, with_clean_sql
from taxilens.operators.reports import hourly_counts
from taxilens.schema import CLEAN_COLUMNS, TRIP_SCHEMA
from taxilens.session import is_file, list_children, rename_folder

CLEAN_SCHEMA = T.StructType(
    list(TRIP_SCHEMA.fields)
    + [
        T.StructField(name, T.DoubleType() if name == "distance_km" else T.IntegerType())
        for name in CLEAN_COLUMNS[len(TRIP_SCHEMA.fields):]
    ]
)


_TABLE = "table-"
#: Rows that a lookup reads or skips at once.
LOOKUP_GROUP_ROWS = 20_000


def publish(rows: DataFrame, uri: str, partition_by: tuple[str, ...] = (), **options) -> str:
    """Write ``rows`` as the table at ``uri``, in place of the one before; returns the folder written."""
    spark, root = rows.sparkSession, uri.rstrip("/")
    name = f"{_TABLE}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").options(**options).partitionBy(*partition_by).parquet(f"{root}/_{name}")
    for old in list_children(spark, root):
        if old.startswith(_TABLE):
            rename_folder(spark, f"{root}/{old}", f"{root}/_{old}")
    rename_folder(spark, f"{root}/_{name}", f"{root}/{name}")
    return f"{root}/{name}"


def land_trips(trips: DataFrame, uri: str) -> str:
    """Clean ``trips`` and land them at ``uri``, partitioned by month, in place of the table before.

    Returns the folder written. Clean rows with a null pickup time land in
    the null-month partition.
    """
    return publish(clean_trips(trips), uri, ("month",))


def lay_out_for_lookups(spark: SparkSession, uri: str, rows_per_group: int = LOOKUP_GROUP_ROWS) -> str:
    """Store the landed table at ``uri`` anew, so that a point-and-hour lookup reads little beside its answer.

    Within each month, trips lie in order of start district and hour. A Parquet reader knows the lowest and
    highest value of every row group and page, and skips those of other districts and hours. Pickup time comes last
    in the order, so a busy district and hour is dealt out over several tasks. All rows stay as they are.
    """
    order = ["month", "district_start", "hour", "pickup_datetime"]
    rows = read_landed(spark, uri).repartitionByRange(*order).sortWithinPartitions(*order)
    return publish(rows, uri, ("month",), **{"parquet.block.row.count.limit": rows_per_group, "parquet.page.row.count.limit": rows_per_group})


def latest_version(spark: SparkSession, uri: str) -> str:
    """The newest completely written table at ``uri``, also while a run is changing over."""
    root = uri.rstrip("/")
    tables = [n for n in list_children(spark, root) if n.lstrip("_").startswith(_TABLE)]
    for name in sorted(tables, key=lambda n: n.lstrip("_"), reverse=True):
        if is_file(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    raise FileNotFoundError(f"no landed table under {uri}")


def read_landed(spark: SparkSession, uri: str) -> DataFrame:
    """The landed clean-trip table, columns in clean-trip order."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(latest_version(spark, uri)).select(*CLEAN_COLUMNS)


def month_hourly_counts(spark: SparkSession, uri: str, month: int = 3) -> DataFrame:
    """Trips per hour of day in one pickup month, reading only that month's partition."""
    return hourly_counts(read_landed(spark, uri).where(F.col("month") == F.lit(month)))


# DuckDB reference SQL over a view ``taxi_trips``: the landed table holds the clean trips,
# and the March report counts them per hour.
TRIP_LANDING_SQL = CLEAN_TRIPS_SQL
MONTH_HOURLY_COUNTS_SQL = with_clean_sql(
    "SELECT hour, count(*) AS trips FROM clean WHERE month = 3 GROUP BY ALL"
)
