"""Merging deliveries into a stored largest-tip-per-day table.

State lives in three Parquet tables under one root:

* ``per_file``: the largest tip per (source_file, date) of the delivery each
  file currently holds, partitioned by file.  It is the durable record of
  which delivery of every file has been merged.
* ``daily``: the published (date, max_tip) table, partitioned by month.
* ``pending``: the months each merge is about to change, appended before
  anything else, so a merge interrupted half way is finished on restart.

A merge takes the newest delivery of each file in the batch, ignores any older
than what ``per_file`` holds, keeps the larger tips of a delivery that comes in
several batches (so merging a batch twice changes nothing), replaces those files' rows in ``per_file``, and recomputes
``daily`` only for the months touched by the new rows or by the rows they
replace.  A re-delivery that lowers or removes a day's top tip lowers the
stored value or removes the date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripledger.functions.time import calendar_date
from tripledger.operators.deliveries import latest_deliveries
from tripledger.operators.lookup import bounded_broadcast

PER_FILE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("max_tip", T.DoubleType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("max_tip", T.DoubleType()),
        T.StructField("month", T.DateType()),
    ]
)
PENDING_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("month", T.DateType())])

# Folder name of the NULL month (trips without a pick-up time).
NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """The stored (date, max_tip) table."""
    return _read(spark, f"{root}/daily", DAILY_SCHEMA).select("date", "max_tip")


def merge_delivery_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Merge the deliveries in ``batch`` (trip rows) into the state under ``root``."""
    per_file_path, daily_path, pending_path = f"{root}/per_file", f"{root}/daily", f"{root}/pending"
    stored = _read(spark, per_file_path, PER_FILE_SCHEMA)
    stored_deliveries = stored.groupBy("source_file").agg(F.max("loaded_at").alias("stored_at"))
    newest = latest_deliveries(batch.select("source_file", "loaded_at"))
    newer = newest.join(stored_deliveries, "source_file", "left").where(
        F.col("stored_at").isNull() | (F.col("loaded_at") >= F.col("stored_at"))
    ).select("source_file", "loaded_at")
    # One row per landed file; stored once, as every step below uses it.
    newer = bounded_broadcast(newer.checkpoint())

    # A delivery may come in several batches: what it brought before still counts.
    arrived = batch.select("source_file", "loaded_at", calendar_date().alias("date"), F.col("tip_amount").alias("max_tip"))
    fresh = (
        arrived.unionByName(stored.select("source_file", "loaded_at", "date", "max_tip"))
        .join(newer, ["source_file", "loaded_at"], "left_semi")
        .groupBy("source_file", "loaded_at", "date")
        .agg(F.max("max_tip").alias("max_tip"))
    )
    # Materialise (small) before step 2 rewrites the per-file state it was
    # computed from; the later steps read paths that are not rewritten.
    fresh = fresh.checkpoint()

    # 1. Record the months this merge changes before changing anything.
    replaced = stored.join(newer.select("source_file"), "source_file", "left_semi")
    months = (
        fresh.select(F.trunc("date", "month").alias("month"))
        .unionByName(replaced.select(F.trunc("date", "month").alias("month")))
        .distinct()
        .select(F.lit(batch_id).cast("long").alias("batch"), "month")
    )
    # Appended, never replaced: a replay of an interrupted merge adds the
    # months it sees now to those recorded by the first attempt (which knew
    # the rows being replaced), and a batch id reused by a later stream only
    # widens the set of months recomputed.
    months.write.mode("append").parquet(f"{pending_path}/batch={batch_id}")
    touched = (
        spark.read.schema(PENDING_SCHEMA)
        .parquet(f"{pending_path}/batch={batch_id}")
        .select("month")
        .distinct()
    )

    # 2. Replace the re-delivered files' per-date rows.
    (
        fresh.select(*PER_FILE_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(per_file_path)
    )

    # 3. Recompute the touched months from the per-file table.
    per_file = _read(spark, per_file_path, PER_FILE_SCHEMA)
    recomputed = (
        per_file.withColumn("month", F.trunc("date", "month"))
        .join(
            touched.select(F.col("month").alias("touched_month")),
            F.col("month").eqNullSafe(F.col("touched_month")),
            "left_semi",
        )
        .groupBy("date", "month")
        .agg(F.max("max_tip").alias("max_tip"))
        .select("date", "max_tip", "month")
    )
    (
        recomputed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(daily_path)
    )
    # A touched month left with no dates at all gets an empty partition.
    kept = recomputed.select(F.col("month").alias("kept_month")).distinct()
    emptied = touched.join(kept, F.col("month").eqNullSafe(F.col("kept_month")), "left_anti")
    nothing = spark.createDataFrame([], DAILY_SCHEMA).drop("month")
    for row in emptied.toLocalIterator():
        folder = NULL_MONTH if row.month is None else row.month.isoformat()
        nothing.write.mode("overwrite").parquet(f"{daily_path}/month={folder}")


def merge_daily_tips_stream(
    spark: SparkSession, trips: DataFrame, root: str, checkpoint: str, available_now: bool = True
):
    """Run ``merge_delivery_batch`` over a stream of landed trip files."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_delivery_batch(spark, batch, root, batch_id)

    writer = trips.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# The stored table after all deliveries: largest tip per date over the current
# delivery of each file, as plain SQL over ``trips``.
MERGE_DAILY_TIPS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, max(tip_amount) AS max_tip
FROM trips
WHERE (source_file, loaded_at) IN (SELECT source_file, max(loaded_at) FROM trips GROUP BY 1)
GROUP BY 1
"""
