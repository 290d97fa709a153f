"""Streaming jobs over the live trip feed.

Every job reads feed lines as a stream (a replayable file source), decodes
them with native expressions and writes to a sink with a checkpoint, so a
stopped job restarts where it left off and counts every line exactly once.

* Stateless jobs (decode, enrich, live filter, landing) append to a Parquet
  file sink, whose commit log makes the output exactly-once.
* Running aggregates keep their state in the checkpoint (complete mode) and
  replace a snapshot table on each trigger, so the latest result is always
  readable as a plain table.
* Jobs that need more than one output or a derived summary per trigger use
  ``foreachBatch`` and write one folder per micro-batch id; a replayed batch
  rewrites its own folder, which keeps them exactly-once as well.

``start_*`` functions start a query and return its handle; ``trigger=None``
processes everything available and stops, a string such as ``"30 seconds"``
runs continuously. ``run_*`` functions run a job over a table folder to
completion under a fresh folder of the shared checkpoint folder and return
the result table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxilens.functions.calendar import instant_wall_clock, wall_clock_instant
from taxilens.functions.geo import quadrant
from taxilens.operators import reports
from taxilens.operators.cleaning import FENCE_SQL, clean_trips
from taxilens.operators.demand import busy_periods, pickups_by_slot
from taxilens.operators.lookups import answer_requests, distinct_requests
from taxilens.operators.sketches import approx_distinct, merge_heavy_hitters
from taxilens.schema import TRIP_COLUMNS, TRIP_SCHEMA
from taxilens.session import exists, list_children, remove_folder, run_folder
from taxilens.sources.feed import read_feed_stream, read_request_stream
from taxilens.sources.tables import read_requests, table_path
from taxilens.streaming.decode import (
    DECODED_FEED_SQL,
    ENRICHED_FEED_SQL,
    QUARANTINE_SQL,
    decode_trips,
    enrich,
    pickup_is_known,
)
from taxilens.streaming.request_matches import read_requests_met, start_request_matches
from taxilens.streaming.trip_state import read_current_trips, start_current_trips

# Counters kept by the live top-points summary: estimates are low by at most N / 2001.
TOP_POINTS_CAPACITY = 2000
# How long after its pickup a line may be received before it is left out as too late.
WATERMARK_DELAY = "2 hours"
# How much longer the windows stay in the state, for files that come out of order.
STATE_DELAY = "1 day"
# Files that a run over a backlog takes at once.
FILES_PER_TRIGGER = 200


# ---------------------------------------------------------------- plumbing


def _with_trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def await_completion(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger=None`` to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_append(
    df: DataFrame,
    output: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    trigger: str | None = None,
) -> StreamingQuery:
    """Append rows to a Parquet file sink, exactly once through its commit log."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _with_trigger(writer, trigger).start()


def start_sink(
    df: DataFrame,
    mode: str,
    sink: str,
    checkpoint: str,
    path: str | None = None,
    trigger: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start any built-in sink (``console``, ``parquet``, ``memory``, ...) in output ``mode``."""
    writer = df.writeStream.outputMode(mode).format(sink).option("checkpointLocation", checkpoint)
    if path:
        writer = writer.option("path", path)
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start()


def start_each_batch(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "complete",
    trigger: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on each micro-batch's output."""
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
    )
    return _with_trigger(writer, trigger).start()


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _latest_batch(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest completely written micro-batch under ``root`` (older than ``before``)."""
    ids = [int(name.split("=", 1)[1]) for name in list_children(spark, root) if name.startswith("batch_id=")]
    for batch_id in sorted(ids, reverse=True):
        folder = _batch_folder(root, batch_id)
        if (before is None or batch_id < before) and exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


class _Versions:
    """Batch folders written by one run, pruned to the newest ``keep``.

    Only folders this run wrote are removed, and the newest two always stay,
    so a replayed micro-batch still finds the version before it.
    """

    def __init__(self, root: str, keep: int = 2):
        self.root, self.keep, self.written = root, keep, []

    def wrote(self, spark: SparkSession, batch_id: int) -> None:
        self.written.append(batch_id)
        while len(self.written) > self.keep:
            remove_folder(spark, _batch_folder(self.root, self.written.pop(0)))


_TRIP_FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when no micro-batch ever wrote data there.

    A sink's folder can exist holding only its commit log; Spark then finds
    no file to take a schema from.
    """
    if exists(spark, path):
        try:
            return spark.read.parquet(path)
        except AnalysisException as error:
            if "infer schema" not in str(error).lower():
                raise
    return spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The table written by the newest micro-batch under ``root``, if any."""
    folder = _latest_batch(spark, root)
    return spark.read.parquet(folder) if folder else None


def start_snapshots(
    df: DataFrame,
    output: str,
    checkpoint: str,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Keep a running aggregate in the checkpoint; publish the table after each trigger.

    ``derive`` turns the complete running table into the published one (for
    example the peak per group). Each trigger writes the full table to its
    own batch folder under ``output`` (a replayed batch rewrites its folder),
    the run keeps its two newest, and ``read_latest`` reads the newest.
    """
    versions = _Versions(output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        (derive(batch) if derive else batch).write.mode("overwrite").parquet(_batch_folder(output, batch_id))
        versions.wrote(batch.sparkSession, batch_id)

    return start_each_batch(df, publish, checkpoint, "complete", trigger)


# ---------------------------------------------------------------- decoding


def decoded(lines: DataFrame, filtered: bool = False) -> DataFrame:
    """seq and the 11 decoded trip fields of each line.

    ``filtered`` says that the caller filters on decoded fields, which then
    are parsed once behind a generator boundary (see ``decode_trips``).
    """
    return decode_trips(lines, isolate=filtered)


def enriched(lines: DataFrame, filtered: bool = False) -> DataFrame:
    """Decoded lines with unrounded distance_km, hour and day_of_year."""
    return enrich(decoded(lines, filtered))


def start_decode(lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    return start_append(decoded(lines), output, checkpoint, trigger=trigger)


def start_enrich(lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    rows = enriched(lines).select("seq", "id", "distance_km", "hour", "day_of_year")
    return start_append(rows, output, checkpoint, trigger=trigger)


def start_long_group_trips(
    lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Live filter on unrounded distance; rows are appended as they arrive, never revised."""
    rows = reports.long_group_trips(enriched(lines, filtered=True)).select(
        "seq", "id", "distance_km", "trip_duration", "passenger_count"
    )
    return start_append(rows, output, checkpoint, trigger=trigger)


# ---------------------------------------------------------------- running counts


def start_hourly_counts(lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Running trips per hour of day over every line (no fence or de-duplication)."""
    return start_snapshots(reports.hourly_counts(enriched(lines)), output, checkpoint, trigger=trigger)


def start_vendor_day_hour_counts(
    lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    return start_snapshots(
        reports.vendor_day_hour_counts(enriched(lines)), output, checkpoint, trigger=trigger
    )


def start_vendor_hour_counts(
    lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    return start_snapshots(reports.vendor_hour_counts(enriched(lines)), output, checkpoint, trigger=trigger)


def start_daily_window_counts(
    lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Running trips per day-long window of pickup time; late lines always count."""
    return start_snapshots(
        reports.window_counts(decoded(lines), "1 day"), output, checkpoint, trigger=trigger
    )


def start_clean_hourly_counts(
    lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Running trips per hour over lines that pass the batch cleaning."""
    return start_snapshots(
        reports.hourly_counts(clean_trips(decoded(lines, filtered=True))), output, checkpoint, trigger=trigger
    )


def start_distinct_trips_approx(
    lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Running approximate distinct trip ids per pickup hour, HLL sketches kept as state."""
    counts = (
        enriched(lines)
        .where(F.col("id").isNotNull() & F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(approx_distinct("id").alias("distinct_ids"))
    )
    return start_snapshots(counts, output, checkpoint, trigger=trigger)


def start_vendor_peak_hours(
    lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Running counts per vendor, day and hour; the peak hours are re-derived each trigger."""
    return start_snapshots(
        reports.vendor_day_hour_counts(enriched(lines)),
        output,
        checkpoint,
        derive=reports.peak_hours,
        trigger=trigger,
    )


def start_peak_count(lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Running (day of year, vendor, hour) counts; after each trigger, record the largest.

    Each trigger adds one row to the history of peaks and writes it as one
    small table to its own batch folder under ``output``; the run keeps its two
    newest. Counts only grow, so peaks never fall.
    """
    counts = reports.vendor_day_hour_counts(enriched(lines))
    versions = _Versions(output)

    def record(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        history = batch.agg(F.max("trips").alias("peak_trips")).select(F.lit(batch_id).cast("bigint").alias("trigger"), "peak_trips")
        previous = _latest_batch(spark, output, before=batch_id)
        if previous:
            history = spark.read.parquet(previous).unionByName(history)
        history.coalesce(1).write.mode("overwrite").parquet(_batch_folder(output, batch_id))
        versions.wrote(spark, batch_id)

    return start_each_batch(counts, record, checkpoint, "complete", trigger)


def read_peak_history(spark: SparkSession, output: str) -> DataFrame:
    """Peak after every trigger: trigger and peak_trips; empty before the first."""
    history = read_latest(spark, output)
    return history if history is not None else spark.createDataFrame([], "trigger bigint, peak_trips bigint")


def start_trip_board(lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """All live reports from one reading of the feed, published together after each trigger.

    The state holds trips and long group trips per day of year, vendor and
    hour, the finest groups that any report needs; a batch's groups are then summed
    up to every report at once. Columns that a report lacks are null.
    """
    long_group = (F.col("distance_km") >= 1.0) & (F.col("trip_duration") >= 600) & (F.col("passenger_count") >= 3)
    counts = enriched(lines).groupBy("day_of_year", "vendor_id", "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(long_group).alias("long_group_trips")
    )
    none = F.lit(None).cast("int")

    def row(report: str, day=none, vendor=none, hour=none, trips="trips"):
        return F.struct(F.lit(report).alias("report"), day.alias("day_of_year"), vendor.alias("vendor_id"), hour.alias("hour"), F.col(trips).alias("trips"))

    day, vendor, hour = F.col("day_of_year"), F.col("vendor_id"), F.col("hour")
    board = F.array(
        row("hour", hour=hour), row("hour_vendor", vendor=vendor, hour=hour), row("day_vendor_hour", day, vendor, hour),
        row("peak"), row("long_group", trips="long_group_trips"),
    )

    def derive(batch: DataFrame) -> DataFrame:
        keys = ["report", "day_of_year", "vendor_id", "hour"]
        trips = F.when(F.col("report") == "peak", F.max("trips")).otherwise(F.sum("trips"))
        return batch.select(F.inline(board)).groupBy(*keys).agg(trips.alias("trips"))

    return start_snapshots(counts, output, checkpoint, derive=derive, trigger=trigger)


def start_lookup_request_counts(
    lines: DataFrame,
    requests: DataFrame,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    requests_table: str | None = None,
) -> StreamingQuery:
    """Live answers to stored point-and-hour requests.

    The feed stream is joined with the static requests: a left-semi
    stream-static join keeps the lines whose (pickup district, hour) some
    request asks about. Only hours 0 to 23 can have lines, so those keys number
    at most 96 (4 districts x 24 hours) and the static side is broadcast.
    Running line counts per key live in the checkpoint, bounded alike. After each
    trigger the counts are joined with the requests, each request_id once,
    and the answers replace the ``output`` table.

    With ``requests_table`` the requests are de-duplicated once, written
    there, and every trigger reads that table instead of repeating the
    de-duplication shuffle over the whole request table. A restarted job goes
    on with the table that is there.
    """
    spark = lines.sparkSession
    reqs = distinct_requests(requests)
    if requests_table:
        complete = lambda: [n for n in list_children(spark, requests_table) if exists(spark, f"{requests_table}/{n}/_SUCCESS")]
        if not complete():
            reqs.write.parquet(f"{requests_table}/{uuid.uuid4().hex}")
        reqs = spark.read.parquet(f"{requests_table}/{complete()[0]}")
    trips = enriched(lines).select(
        quadrant("pickup_longitude", "pickup_latitude").alias("district_start"), "hour"
    )
    asked = (
        reqs.where(F.col("district").isNotNull() & F.col("request_hour").between(0, 23))
        .select(F.col("district").alias("district_start"), F.col("request_hour").alias("hour"))
        .distinct()
    )
    counts = reports.district_hour_counts(trips.join(F.broadcast(asked), ["district_start", "hour"], "left_semi"))
    return start_snapshots(
        counts, output, checkpoint, derive=lambda batch: answer_requests(reqs, batch), trigger=trigger
    )


def start_top_pickup_points(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    capacity: int = TOP_POINTS_CAPACITY,
    trigger: str | None = None,
) -> StreamingQuery:
    """Running heavy-hitter summary of exact pickup points (Misra-Gries, mergeable).

    Each trigger counts its own lines per point with a distributed
    aggregate, merges them into the summary of the previous trigger and
    keeps at most ``capacity`` counters; the summary (bounded, never the raw
    points) is written to the trigger's own folder under ``output``, and the
    run keeps only its two newest summaries.
    """
    points = decoded(lines, filtered=True).where(pickup_is_known()).select(
        "pickup_longitude", "pickup_latitude"
    )
    keys = ["pickup_longitude", "pickup_latitude"]
    versions = _Versions(output)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The merge reads the batch's counts twice (cut-off, then write).
        counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).persist()
        try:
            previous = _latest_batch(spark, output, before=batch_id)
            summary = spark.read.parquet(previous) if previous else None
            merge_heavy_hitters(summary, counts, keys, capacity).write.mode("overwrite").parquet(
                _batch_folder(output, batch_id)
            )
        finally:
            counts.unpersist()
        versions.wrote(spark, batch_id)

    return start_each_batch(points, merge, checkpoint, "append", trigger)


def top_points(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest counters of a top-points summary."""
    return (
        summary.orderBy(F.desc("n"), "pickup_longitude", "pickup_latitude")
        .limit(k)
        .select("pickup_longitude", "pickup_latitude", F.col("n").alias("est_trips"))
    )


def start_watermarked_hourly_counts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    delay: str = WATERMARK_DELAY,
    trigger: str | None = None,
) -> StreamingQuery:
    """Running trips per hour-long event-time window; lines that arrive too late are left out.

    A line is too late when it was received more than ``delay`` after its
    pickup. That is judged on the line alone, so the result is the same however the
    feed is cut into files and triggers. Pickups after the time of receipt are
    clock errors and left out as well. The watermark only bounds the state: windows
    are dropped from it ``STATE_DELAY`` after the latest pickup, on top of
    ``delay``, which leaves room for files that come out of order.

    Update mode emits only changed windows, which are merged into
    the previous result: every trigger writes the full table to its own
    batch folder under ``output``, and the run keeps only its two newest.
    """
    pickup, received = F.col("pickup_datetime"), F.col("received_at")
    counts = (
        decode_trips(lines, keep=("received_at",), isolate=True)
        .where((pickup <= received) & (pickup + F.expr(f"INTERVAL '{delay}'") >= received))
        .select(wall_clock_instant("pickup_datetime").alias("event_time"))
        .withWatermark("event_time", f"{delay} {STATE_DELAY}")
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            instant_wall_clock("w.start").alias("window_start"),
            instant_wall_clock("w.end").alias("window_end"),
            "trips",
        )
    )

    versions = _Versions(output)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _latest_batch(spark, output, before=batch_id)
        table = batch
        if previous:
            kept = spark.read.parquet(previous).join(batch.select("window_start"), "window_start", "left_anti")
            table = kept.unionByName(batch)
        table.write.mode("overwrite").parquet(_batch_folder(output, batch_id))
        versions.wrote(spark, batch_id)

    return start_each_batch(counts, upsert, checkpoint, "update", trigger)


def start_busy_periods(lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Unbroken runs of pickups at one point, kept current however late a line comes.

    The state knows each trip's pickups per point and half hour, so lines sent again change nothing. What a trigger
    changed there is added to ``output/pickups``, in a folder of its own that a replay writes anew. The periods are then
    worked out from all of them, as a late line can join two periods, and replace those in ``output/periods``;
    ``read_latest`` reads them.
    """
    pickups = pickups_by_slot(clean_trips(decoded(lines, filtered=True)))
    versions = _Versions(f"{output}/periods")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(_batch_folder(f"{output}/pickups", batch_id))
        known = spark.read.parquet(f"{output}/pickups").where(F.col("batch_id") <= batch_id)
        busy_periods(known).write.mode("overwrite").parquet(_batch_folder(f"{output}/periods", batch_id))
        versions.wrote(spark, batch_id)

    return start_each_batch(pickups, publish, checkpoint, "update", trigger)


# ---------------------------------------------------------------- validation and landing


def start_quarantine(lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Split lines into decoded good trips and bad lines with a reason.

    Good lines go to ``output/trips``, bad ones to ``output/quarantine``,
    each micro-batch to its own folder: every line lands in exactly one.
    """
    judged = decode_trips(lines, keep=("seq", "value"), reason=True)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNull()).drop("value", "reason").write.mode("overwrite").parquet(
                _batch_folder(f"{output}/trips", batch_id)
            )
            batch.where(F.col("reason").isNotNull()).select("seq", "value", "reason").write.mode(
                "overwrite"
            ).parquet(_batch_folder(f"{output}/quarantine", batch_id))
        finally:
            batch.unpersist()

    return start_each_batch(judged, split, checkpoint, "append", trigger)


def read_quarantine(spark: SparkSession, output: str, part: str = "quarantine") -> DataFrame:
    """Lines set aside (``part='quarantine'``) or good decoded trips (``part='trips'``)."""
    schema = "seq bigint, value string, reason string" if part == "quarantine" else f"seq bigint, {_TRIP_FIELDS}"
    return _read_or_empty(spark, f"{output}/{part}", schema).drop("batch_id")


def start_feed_landing(lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Land good lines, decoded, as Parquet partitioned by pickup month, exactly once."""
    good = decode_trips(lines, reason=True).where(F.col("reason").isNull()).drop("reason")
    rows = good.withColumn("pickup_month", F.month("pickup_datetime"))
    return start_append(rows, output, checkpoint, partition_by=("pickup_month",), trigger=trigger)


def read_landed_feed(spark: SparkSession, output: str) -> DataFrame:
    """The landed good feed lines: seq and the 11 trip fields."""
    return _read_or_empty(spark, output, f"seq bigint, {_TRIP_FIELDS}").select("seq", *TRIP_COLUMNS)


# ---------------------------------------------------------------- runners over a table folder


def _run(spark: SparkSession, data_dir: str, job: str, start, files_per_trigger: int = FILES_PER_TRIGGER):
    folder = run_folder(spark, job)
    lines = read_feed_stream(spark, table_path(data_dir, "trip_feed"), files_per_trigger)
    await_completion(start(lines, f"{folder}/output", f"{folder}/checkpoint"))
    return f"{folder}/output"


def _snapshot(spark: SparkSession, output: str, schema: str) -> DataFrame:
    table = read_latest(spark, output)
    return table if table is not None else spark.createDataFrame([], schema)


def run_stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line decoded into seq and the 11 typed trip fields."""
    return _read_or_empty(spark, _run(spark, data_dir, "stream_decode", start_decode), f"seq bigint, {_TRIP_FIELDS}")


def run_stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded line with unrounded distance, hour and day of year."""
    return _read_or_empty(
        spark,
        _run(spark, data_dir, "stream_enrich", start_enrich),
        "seq bigint, id string, distance_km double, hour int, day_of_year int",
    )


def run_stream_long_group_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live filter: lines of at least 1 km and 10 minutes with three or more passengers."""
    return _read_or_empty(
        spark,
        _run(spark, data_dir, "stream_long_group_trips", start_long_group_trips),
        "seq bigint, id string, distance_km double, trip_duration int, passenger_count int",
    )


def run_live_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lines per pickup hour, restartable from the checkpoint."""
    return _snapshot(spark, _run(spark, data_dir, "live_hourly_counts", start_hourly_counts), "hour int, trips bigint")


def run_stream_vendor_day_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lines per day of year, vendor and hour."""
    return _snapshot(
        spark,
        _run(spark, data_dir, "stream_vendor_day_hour_counts", start_vendor_day_hour_counts),
        "day_of_year int, vendor_id int, hour int, trips bigint",
    )


def run_stream_vendor_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lines per hour and vendor."""
    return _snapshot(
        spark, _run(spark, data_dir, "stream_vendor_hour_counts", start_vendor_hour_counts), "hour int, vendor_id int, trips bigint"
    )


def run_stream_daily_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lines per day-long window of pickup time, late lines included."""
    return _snapshot(
        spark,
        _run(spark, data_dir, "stream_daily_window_counts", start_daily_window_counts),
        "window_start timestamp_ntz, window_end timestamp_ntz, trips bigint",
    )


def run_stream_clean_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lines per hour over lines that pass the batch cleaning."""
    return _snapshot(
        spark, _run(spark, data_dir, "stream_clean_hourly_counts", start_clean_hourly_counts), "hour int, trips bigint"
    )


def run_stream_distinct_trips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running approximate distinct trip ids per pickup hour."""
    return _snapshot(
        spark,
        _run(spark, data_dir, "stream_distinct_trips_approx", start_distinct_trips_approx),
        "hour int, distinct_ids bigint",
    )


def run_stream_vendor_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest hour per vendor and day of year over the feed."""
    return _snapshot(
        spark,
        _run(spark, data_dir, "stream_vendor_peak_hours", start_vendor_peak_hours),
        "vendor_id int, day_of_year int, hour int, trips bigint",
    )


def run_stream_peak_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak after the last trigger, as one row."""
    output = _run(spark, data_dir, "stream_peak_count", start_peak_count)
    history = read_peak_history(spark, output)
    return history.orderBy(F.desc("trigger")).limit(1).select("peak_trips")


def run_live_trip_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """All live reports in one table, from one reading of the feed."""
    schema = "report string, day_of_year int, vendor_id int, hour int, trips bigint"
    return _snapshot(spark, _run(spark, data_dir, "live_trip_board", start_trip_board), schema)


def run_stream_current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every trip in the feed."""
    output = _run(spark, data_dir, "stream_current_trips", start_current_trips)
    return read_current_trips(spark, output) if exists(spark, output) else spark.createDataFrame([], f"seq bigint, {_TRIP_FIELDS}")


def run_stream_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each pickup point was busy: unbroken runs of pickups by at least two trips."""
    output = _run(spark, data_dir, "stream_busy_periods", start_busy_periods)
    schema = "pickup_longitude double, pickup_latitude double, period_start timestamp_ntz, period_end timestamp_ntz, trips bigint"
    return _snapshot(spark, f"{output}/periods", schema)


def run_stream_requests_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the trips that started in its district within an hour of asking."""
    requests = read_request_stream(spark, table_path(data_dir, "lookup_requests"), FILES_PER_TRIGGER)
    output = _run(spark, data_dir, "stream_requests_met", lambda lines, out, ck: start_request_matches(lines, requests, out, ck))
    if not exists(spark, output):
        return spark.createDataFrame([], "request_id bigint, district int, trips bigint, first_pickup timestamp_ntz")
    return read_requests_met(spark, output)


def run_stream_lookup_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live answers to every stored point-and-hour request."""
    requests = read_requests(spark, table_path(data_dir, "lookup_requests"))
    output = _run(
        spark,
        data_dir,
        "stream_lookup_request_counts",
        lambda lines, out, ck: start_lookup_request_counts(
            lines, requests, out, ck, requests_table=f"{out}_requests"
        ),
    )
    return _snapshot(spark, output, "request_id bigint, district int, trips bigint")


def run_stream_top_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten busiest exact pickup points of the feed."""
    output = _run(spark, data_dir, "stream_top_pickup_points", start_top_pickup_points)
    summary = read_latest(spark, output)
    if summary is None:
        return spark.createDataFrame([], "pickup_longitude double, pickup_latitude double, est_trips bigint")
    return top_points(summary, 10)


def run_stream_hourly_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per hour-long event-time window under a watermark."""
    output = _run(spark, data_dir, "stream_hourly_counts_watermarked", start_watermarked_hourly_counts)
    table = read_latest(spark, output)
    if table is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, trips bigint")
    return table


def run_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad feed lines with the reason they were set aside."""
    return read_quarantine(spark, _run(spark, data_dir, "feed_quarantine", start_quarantine))


def run_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good feed lines landed once each as month-partitioned Parquet, read back."""
    return read_landed_feed(spark, _run(spark, data_dir, "feed_landing", start_feed_landing))


# ---------------------------------------------------------------- DuckDB reference SQL
# Final results of the streaming jobs once the whole feed has been read,
# in DuckDB's dialect over views ``trip_feed`` and ``lookup_requests``.


def _over_enriched(body: str) -> str:
    return f"WITH enriched AS ({ENRICHED_FEED_SQL}) {body}"


STREAM_DECODE_SQL = DECODED_FEED_SQL
STREAM_ENRICH_SQL = _over_enriched("SELECT seq, id, distance_km, hour, day_of_year FROM enriched")
STREAM_LONG_GROUP_TRIPS_SQL = _over_enriched(
    "SELECT seq, id, distance_km, trip_duration, passenger_count FROM enriched "
    "WHERE distance_km >= 1 AND trip_duration >= 600 AND passenger_count > 2"
)
LIVE_HOURLY_COUNTS_SQL = _over_enriched("SELECT hour, count(*) AS trips FROM enriched GROUP BY ALL")
STREAM_VENDOR_DAY_HOUR_COUNTS_SQL = _over_enriched(
    "SELECT day_of_year, vendor_id, hour, count(*) AS trips FROM enriched GROUP BY ALL"
)
STREAM_VENDOR_HOUR_COUNTS_SQL = _over_enriched(
    "SELECT hour, vendor_id, count(*) AS trips FROM enriched GROUP BY ALL"
)
STREAM_PEAK_COUNT_SQL = _over_enriched(
    "SELECT max(n) AS peak_trips FROM (SELECT count(*) AS n FROM enriched GROUP BY day_of_year, vendor_id, hour)"
)
STREAM_VENDOR_PEAK_HOURS_SQL = _over_enriched(
    "SELECT vendor_id, day_of_year, hour, count(*) AS trips FROM enriched "
    "WHERE vendor_id IS NOT NULL AND day_of_year IS NOT NULL AND hour IS NOT NULL GROUP BY vendor_id, day_of_year, hour "
    "QUALIFY row_number() OVER (PARTITION BY vendor_id, day_of_year ORDER BY count(*) DESC, hour) = 1"
)
STREAM_DAILY_WINDOW_COUNTS_SQL = _over_enriched(
    "SELECT date_trunc('day', pickup_datetime) AS window_start, "
    "date_trunc('day', pickup_datetime) + INTERVAL 1 DAY AS window_end, count(*) AS trips "
    "FROM enriched WHERE pickup_datetime IS NOT NULL GROUP BY ALL"
)
STREAM_CLEAN_HOURLY_COUNTS_SQL = _over_enriched(
    f"SELECT hour, count(*) AS trips FROM enriched WHERE {FENCE_SQL} AND round_even(distance_km, 3) > 0 GROUP BY ALL"
)
STREAM_BUSY_PERIODS_SQL = _over_enriched(
    f"""SELECT pickup_longitude, pickup_latitude, min(pickup_datetime) AS period_start, max(pickup_datetime) AS period_end, count(DISTINCT id) AS trips
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY pickup_longitude, pickup_latitude ORDER BY pickup_datetime) AS period
      FROM (SELECT *, pickup_datetime > lag(pickup_datetime) OVER (PARTITION BY pickup_longitude, pickup_latitude ORDER BY pickup_datetime) + INTERVAL 30 MINUTES AS starts
            FROM enriched WHERE {FENCE_SQL} AND round_even(distance_km, 3) > 0 AND id IS NOT NULL AND pickup_datetime IS NOT NULL))
GROUP BY pickup_longitude, pickup_latitude, period HAVING count(DISTINCT id) >= 2"""
)
STREAM_LOOKUP_REQUEST_COUNTS_SQL = _over_enriched(
    """, counts AS (
    SELECT CASE WHEN pickup_longitude IS NULL OR pickup_latitude IS NULL OR isnan(pickup_longitude) OR isnan(pickup_latitude) THEN NULL
                WHEN pickup_longitude > -73.9784855::DOUBLE AND pickup_latitude > 40.729003::DOUBLE THEN 1
                WHEN pickup_latitude > 40.729003::DOUBLE THEN 2
                WHEN pickup_longitude > -73.9784855::DOUBLE THEN 3 ELSE 4 END AS district,
           hour, count(*) AS n
    FROM enriched GROUP BY ALL
), requests AS (
    SELECT request_id,
           CASE WHEN longitude IS NULL OR latitude IS NULL OR isnan(longitude) OR isnan(latitude) THEN NULL
                WHEN longitude > -73.9784855::DOUBLE AND latitude > 40.729003::DOUBLE THEN 1
                WHEN latitude > 40.729003::DOUBLE THEN 2
                WHEN longitude > -73.9784855::DOUBLE THEN 3 ELSE 4 END AS district,
           hour
    FROM (SELECT DISTINCT ON (request_id) * FROM lookup_requests)
)
SELECT r.request_id, r.district,
       CASE WHEN r.district IS NULL OR r.hour IS NULL THEN NULL ELSE coalesce(c.n, 0) END AS trips
FROM requests r LEFT JOIN counts c ON c.district = r.district AND c.hour = r.hour"""
)
STREAM_REQUESTS_MET_SQL = _over_enriched(
    f""", trips AS (
    SELECT e.id, e.pickup_datetime,
           CASE WHEN pickup_longitude > -73.9784855::DOUBLE AND pickup_latitude > 40.729003::DOUBLE THEN 1
                WHEN pickup_latitude > 40.729003::DOUBLE THEN 2
                WHEN pickup_longitude > -73.9784855::DOUBLE THEN 3 ELSE 4 END AS district
    FROM enriched e JOIN trip_feed f USING (seq)
    WHERE {FENCE_SQL} AND round_even(distance_km, 3) > 0 AND e.id IS NOT NULL AND f.received_at <= e.pickup_datetime + INTERVAL 24 HOURS
), requests AS (
    SELECT request_id, asked_at,
           CASE WHEN longitude IS NULL OR latitude IS NULL OR isnan(longitude) OR isnan(latitude) THEN NULL
                WHEN longitude > -73.9784855::DOUBLE AND latitude > 40.729003::DOUBLE THEN 1
                WHEN latitude > 40.729003::DOUBLE THEN 2
                WHEN longitude > -73.9784855::DOUBLE THEN 3 ELSE 4 END AS district
    FROM (SELECT DISTINCT ON (request_id) * FROM lookup_requests)
)
SELECT r.request_id, r.district, CASE WHEN r.district IS NOT NULL THEN count(DISTINCT t.id) END AS trips, min(t.pickup_datetime) AS first_pickup
FROM requests r LEFT JOIN trips t ON t.district = r.district AND t.pickup_datetime BETWEEN r.asked_at AND r.asked_at + INTERVAL 1 HOUR
GROUP BY r.request_id, r.district"""
)
# The last of each trip's different good lines, each taken where it first came.
STREAM_CURRENT_TRIPS_SQL = f"""WITH firsts AS (SELECT min(seq) AS seq FROM trip_feed GROUP BY value)
SELECT * FROM ({DECODED_FEED_SQL}) WHERE seq IN (SELECT seq FROM firsts) AND seq NOT IN (SELECT seq FROM ({QUARANTINE_SQL}))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1"""
FEED_QUARANTINE_SQL = QUARANTINE_SQL
FEED_LANDING_SQL = (
    f"SELECT * FROM ({DECODED_FEED_SQL}) WHERE seq NOT IN (SELECT seq FROM ({QUARANTINE_SQL}))"
)
