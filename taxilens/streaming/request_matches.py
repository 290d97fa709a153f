"""Whether taxis were at hand for those who asked: the trip feed joined live with the stream of requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxilens.functions.calendar import wall_clock_instant
from taxilens.functions.geo import quadrant
from taxilens.operators.cleaning import geofence, trip_km
from taxilens.streaming.decode import decode_trips

#: A pickup meets a request when it follows within this time.
WAIT = "INTERVAL '1' HOUR"
#: Lines received further than this from their pickup, before or after it, are left out.
NEAR = "INTERVAL '24' HOUR"
#: How far event times may run behind the latest one: trips are received a day after their pickup at most.
TRIP_DELAY, REQUEST_DELAY = "26 hours", "2 hours"
#: A district's trips and requests are dealt out by stretches of so many seconds.
SLOT = 600


def _slot(moment: Column) -> Column:
    return F.floor(F.unix_seconds(moment) / SLOT)


def match_requests(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """request_id, district, id and pickup_datetime of each clean trip that meets a request, and a row without trip per request.

    A trip's event time is its pickup, or its receipt where a clock ran ahead, so that one wrong clock makes no other
    trip late. Spark forgets a request once no trip of its hour can come any more, and a trip once no request
    for it can; both follow the slower of the two streams, so either may run ahead.
    """
    pickup, received, wait, apart = F.col("pickup_datetime"), F.col("received_at"), F.expr(WAIT), F.expr(NEAR)
    near = pickup.between(received - apart, received + apart) & F.col("id").isNotNull()
    trips = (
        geofence(decode_trips(lines, keep=("received_at",)).where(near))
        .where(trip_km() > 0)
        .select(
            "id", "pickup_datetime", quadrant("pickup_longitude", "pickup_latitude").alias("trip_district"),
            _slot(wall_clock_instant("pickup_datetime")).alias("trip_slot"), wall_clock_instant(F.least(pickup, received)).alias("seen"),
        )
        .withWatermark("seen", TRIP_DELAY)
    )
    asked = requests.select("request_id", quadrant("longitude", "latitude").alias("district"), "asked_at", wall_clock_instant("asked_at").alias("asked"))
    slots = F.sequence(_slot(F.col("asked")), _slot(F.col("asked") + wait))
    waiting = asked.where("district is not null").select("*", F.explode(slots).alias("slot")).withWatermark("asked", REQUEST_DELAY)
    meets = (
        (F.col("trip_district") == F.col("district")) & (F.col("trip_slot") == F.col("slot"))
        & (pickup >= F.col("asked_at")) & (pickup <= F.col("asked_at") + wait)
        # Follows from the rest, and tells Spark how long to remember either side.
        & (F.col("seen") >= F.col("asked") - apart) & (F.col("seen") <= F.col("asked") + wait)
    )
    met = trips.join(waiting, meets).select("request_id", "district", "id", "pickup_datetime")
    return met.unionAll(asked.select("request_id", "district", F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")))


def start_request_matches(lines: DataFrame, requests: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Add each trigger's matches to ``output``, in a folder of its own that a replay writes anew; ``read_requests_met`` sums them up."""

    def add(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("request_id", "district", "id").agg(F.min("pickup_datetime").alias("pickup_datetime"))
        first.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = match_requests(lines, requests).writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(add)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def read_requests_met(spark: SparkSession, output: str) -> DataFrame:
    """Per request so far: request_id, district, trips (different ids) and first_pickup; both null without a district."""
    trips = spark.read.parquet(output).groupBy("request_id", "district", "id").agg(F.min("pickup_datetime").alias("first"))
    known = F.col("district").isNotNull()
    return trips.groupBy("request_id", "district").agg(F.count("id").alias("n"), F.min("first").alias("first_pickup")).select(
        "request_id", "district", F.when(known, F.col("n")).alias("trips"), "first_pickup"
    )
