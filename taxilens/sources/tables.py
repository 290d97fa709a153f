"""Parquet tables of trips, feed lines and lookup requests.

Tables are read with their declared schemas, so no inference pass runs and
timestamps are always wall-clock TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.schema import FEED_SCHEMA, REQUEST_SCHEMA, TRIP_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trip export as Parquet, with the declared 11-column trip schema."""
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed lines (seq, received_at, value) as a static table."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Stored point-and-hour lookup requests."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """A text collection with at least a ``text`` column."""
    return spark.read.parquet(path)
