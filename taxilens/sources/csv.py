"""The trip export as header CSV.

Writing quotes values holding separators, quotes or line breaks; strings keep surrounding spaces, carriage
returns and line breaks, and an empty string stays distinct from null.
Reading uses the declared schema (no inference pass) unless asked to infer
the types from the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.schema import TRIP_SCHEMA

# Microsecond layout for timestamps without time zone.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# A null is written as an unquoted empty field and an empty string as a quoted one,
# so the two stay apart when read back.
_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
    "lineSep": "\n",
}


def write_trips_csv(trips: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write trips as header CSV, quoting values that need it, to a new folder ``path``.

    Files are capped at ``max_records_per_file`` rows so that a reader, which
    must parse each file whole because quoted values may hold line breaks,
    still gets many files to read in parallel.
    """
    (
        trips.write.mode("errorifexists")
        .options(**_CSV_OPTIONS)
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )


def _empty_mark() -> str:
    """What quoted empty fields are read as, before they turn back into empty strings.

    An unquoted empty field is null. The mark is new for each read, so no value in the data equals it.
    """
    return f"empty-{uuid.uuid4().hex}"


def _reader(spark: SparkSession, empty_mark: str, multi_line: bool = True):
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("emptyValue", empty_mark)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "PERMISSIVE")
    )


def _restore_empty_strings(df: DataFrame, empty_mark: str) -> DataFrame:
    return df.withColumns(
        {
            f.name: F.when(F.col(f.name) == F.lit(empty_mark), F.lit("")).otherwise(F.col(f.name))
            for f in df.schema.fields
            if isinstance(f.dataType, T.StringType)
        }
    )


def read_trips_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read header CSV trips with the declared trip schema; never infers types.

    ``multi_line`` reads quoted values that hold line breaks, which makes
    each file one task; for exports known to hold no line break inside a
    value, ``multi_line=False`` lets Spark split large files across tasks
    (carriage returns inside values still read back, as lines end at ``\\n``).
    """
    mark = _empty_mark()
    return _restore_empty_strings(_reader(spark, mark, multi_line).schema(TRIP_SCHEMA).csv(path), mark)


def read_trips_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read header CSV trips with column types inferred from the data.

    Inference costs a pass over (a ``sampling_ratio`` share of) the data.
    Inferred timestamps are session-zoned; they are re-read as wall-clock
    TIMESTAMP_NTZ, so calendar parts never shift with the session time zone.
    """
    mark = _empty_mark()
    inferred = (
        _reader(spark, mark)
        .option("inferSchema", "true")
        .option("samplingRatio", sampling_ratio)
        .csv(path)
        .schema
    )
    fields = [
        T.StructField(f.name, T.TimestampNTZType(), f.nullable)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
        else f
        for f in inferred.fields
    ]
    return _restore_empty_strings(_reader(spark, mark).schema(T.StructType(fields)).csv(path), mark)
