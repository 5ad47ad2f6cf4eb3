"""Streaming jobs that keep results current as trip files land.

Every job reads a landing folder of Parquet files in the trips layout as a
file stream, keeps its progress in a checkpoint folder, and can be run
continuously or with ``availableNow`` (consume what has landed, then stop).
Restarting from the checkpoint neither loses nor repeats a file.  Results do
not depend on how files are split into micro-batches:

* ``stream_long_trips`` appends long trips to a Parquet table through the
  exactly-once file sink.
* ``stream_revenue_by_borough`` keeps per-zone-id partial sums in streaming
  state (one row per zone id) and, after each batch, rewrites the small
  per-borough result from them.
* ``stream_max_tip_per_day`` keeps one state row per date, with no watermark,
  so late trips still update their day.
* ``stream_hourly_pickups_watermarked`` closes each hour once the event-time
  watermark passes it and drops trips arriving after that.
* ``stream_ingest_landing`` upserts each batch's deliveries into the trip
  table by source file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.money import exact_sum, money_partials, money_total
from tripledger.functions.time import calendar_date, duration_minutes, epoch_seconds, hour_start
from tripledger.operators.filters import long_trip_condition
from tripledger.operators.lookup import zone_key
from tripledger.sources import landing
from tripledger.sources.tables import TRIP_SCHEMA


def trip_stream(
    spark: SparkSession, landing_dir: str, file_pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Trip rows from Parquet files landing in ``landing_dir`` (names matching ``file_pattern``)."""
    reader = spark.readStream.schema(TRIP_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(writer, available_now: bool):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_long_trips(
    trips: DataFrame, result_path: str, checkpoint: str, available_now: bool = True,
    min_passengers=2, min_distance=5,
):
    """Append every long multi-passenger trip, with ``duration_minutes``, to ``result_path``."""
    long_trips = trips.where(long_trip_condition(min_passengers, min_distance)).withColumn(
        "duration_minutes", duration_minutes()
    )
    writer = (
        long_trips.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", result_path)
    )
    return _run(writer, available_now)


def _overwrite_each_batch(result_path: str, build):
    """A foreachBatch function that rewrites ``result_path`` from the batch's full state."""

    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(result_path)

    return write


def stream_revenue_by_borough(
    trips: DataFrame, zones: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
):
    """Running total charged and trip count per drop-off Borough.

    State holds exact partial sums per drop-off zone id; each batch joins
    that small table to the lookup (every matching row counts) and rewrites
    the per-borough result.
    """
    per_id = trips.groupBy(F.col("DOLocationID").cast("bigint").alias("location_id")).agg(
        *[e.alias(n) for n, e in money_partials("total_amount", "revenue").items()],
        F.count(F.lit(1)).alias("trips"),
    )
    lookup = zone_key(zones, ["Borough"])

    def by_borough(state: DataFrame) -> DataFrame:
        return (
            state.join(lookup, "location_id")
            .groupBy("Borough")
            .agg(money_total("revenue").alias("total_revenue"), F.sum("trips").alias("trip_count"))
        )

    writer = (
        per_id.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(result_path, by_borough))
    )
    return _run(writer, available_now)


def stream_max_tip_per_day(
    trips: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
):
    """Running largest tip per pick-up date; no watermark, so no trip is dropped as late."""
    daily = trips.groupBy(calendar_date().alias("date")).agg(F.max("tip_amount").alias("max_tip"))
    writer = (
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(result_path, lambda state: state))
    )
    return _run(writer, available_now)


def stream_hourly_pickups_watermarked(
    trips: DataFrame, result_path: str, checkpoint: str, lateness: str = "62 days",
    available_now: bool = True,
):
    """Trip counts and revenue per (pick-up hour, pick-up zone id), appended once each
    hour closes.

    The watermark trails the latest pick-up hour seen by ``lateness``; an
    hour is emitted when the watermark passes it, and trips for hours already
    closed are dropped.  The event time is the wall-clock hour read as UTC,
    so zone rules never shift it.  The default suits monthly files, which land
    weeks after their first trips.  A trip dated after its own delivery counts
    at the hour of the delivery, so a wrong clock never closes other hours.
    """
    events = (
        trips.where(F.col("tpep_pickup_datetime").isNotNull())
        .withColumn("hour_start", hour_start())
        .withColumn(
            "event_hour",
            F.least(F.timestamp_seconds(epoch_seconds("hour_start")), F.date_trunc("hour", "loaded_at")),
        )
        .withWatermark("event_hour", lateness)
    )
    hourly = events.groupBy("event_hour", "hour_start", "PULocationID").agg(
        F.count(F.lit(1)).alias("trip_count"), exact_sum("total_amount").alias("total_revenue")
    )
    out = hourly.select("hour_start", "PULocationID", "trip_count", "total_revenue")
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", result_path)
    )
    return _run(writer, available_now)


def stream_ingest_landing(
    spark: SparkSession, trips: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
):
    """Keep the partitioned trip table current: each batch's deliveries replace their
    files' earlier rows.  Replaying a batch after a restart changes nothing.

    ``trips`` reads landed files (see ``trip_stream``).  A delivery may arrive as
    several files and in several batches.  Raw files without ``source_file`` and
    ``loaded_at`` get them from their name and modification time.
    """
    file = F.col("_metadata")
    trips = trips.withColumns(
        {
            "source_file": F.coalesce("source_file", file["file_name"]),
            "loaded_at": F.coalesce("loaded_at", file["file_modification_time"]),
            landing.PART_COLUMN: file["file_path"],
        }
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        landing.ingest_landing_files(spark, batch, table_path)

    writer = trips.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _run(writer, available_now)
