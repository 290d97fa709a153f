"""Live trip feed as a stream of text lines.

The feed is read from a replayable file source (a folder or glob of Parquet
files with ``seq``, ``received_at`` and ``value``, or of plain text files),
so every micro-batch can be re-read after a failure and the checkpoint gives
exactly-once results. Any stream with a ``value`` column, Spark's socket or
Kafka sources included, can be decoded the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.schema import FEED_SCHEMA, REQUEST_SCHEMA
from taxilens.session import stream_path


def read_feed_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream feed lines (seq, received_at, value) from Parquet files at ``path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def read_request_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream stored point-and-hour requests from Parquet files at ``path``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def read_text_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw text lines (one ``value`` per line) from text files at ``path``."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(stream_path(spark, path))
