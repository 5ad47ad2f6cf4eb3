"""All landed trips as one table by pick-up month, in few large files.

Trips land in many small files named by month, but trips of other months slip
in.  Here each pick-up month gets a folder of its own, with as many files as its
size needs, so reading a month opens these files and no others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions.time import month_start
from tripledger.operators.lookup import bounded_broadcast
from tripledger.sources.tables import LOAD_TRIP_FILES_SQL, TRIP_SCHEMA

#: Bytes aimed at for each stored file.  Rows of one month may compress up to
#: four times better than the average before its files fall below 64 MB.
FILE_BYTES = 256 << 20


def stored_row_bytes(*stored: DataFrame) -> float:
    """Mean bytes of a row in the files that ``stored`` tables are read from; reads no column."""
    files = [df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path", "file_size").count() for df in stored]
    total = reduce(DataFrame.unionByName, files).agg(F.sum("file_size") / F.sum("count")).first()[0]
    return total or 1.0


def compact_trips(trips: DataFrame, path: str, row_bytes: float, file_bytes: int = FILE_BYTES) -> None:
    """Store ``trips`` in the new folder ``path``, apart by pick-up month.

    A month takes one file for every ``file_bytes`` that its rows are expected
    to fill, and one at least.  Its rows are dealt evenly, so neither a large
    month nor many copies of a trip end up in one task.  Trips without a
    pick-up time form a month of their own.
    """
    placed = trips.withColumn("pickup_month", month_start().cast("date"))
    needed = F.greatest(F.floor(F.count(F.lit(1)) * row_bytes / file_bytes), F.lit(1)).cast("int")
    months = placed.groupBy("pickup_month").agg(needed.alias("files")).persist()
    try:
        count = months.agg(F.sum("files")).first()[0] or 1
        before = F.sum("files").over(Window.orderBy("pickup_month")) - F.col("files")
        shares = bounded_broadcast(months.select(F.col("pickup_month").alias("month"), "files", before.alias("before")))
        # A row's number depends only on its place in its file, so a repeated task deals alike.
        turn = F.pmod(F.xxhash64("number"), F.col("files"))
        (
            placed.withColumn("number", F.monotonically_increasing_id())
            .join(shares, F.col("pickup_month").eqNullSafe(F.col("month")))
            .withColumn("file", (F.col("before") + turn).cast("int"))
            .repartitionById(count, "file")
            .select(*trips.columns, "pickup_month")
            .write.partitionBy("pickup_month").parquet(path)
        )
    finally:
        months.unpersist()


def read_compact_trips(spark: SparkSession, path: str) -> DataFrame:
    """The stored table; a filter on ``pickup_month`` opens the files of these months only."""
    return spark.read.schema(T.StructType([*TRIP_SCHEMA, T.StructField("pickup_month", T.DateType())])).parquet(path)


def stored_months(table: DataFrame) -> DataFrame:
    """Rows, landed files and stored files of each pick-up month of a stored table."""
    parts = table.groupBy("pickup_month", "source_file", F.col("_metadata.file_path").alias("stored")).count()
    return parts.groupBy("pickup_month").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("source_file").alias("landed_files"),
        F.count_distinct("stored").alias("stored_files"),
    )


# For tables whose months each fit in one stored file.
STORED_MONTHS_SQL = f"""
WITH landed AS ({LOAD_TRIP_FILES_SQL})
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, count(*) AS row_count,
       count(DISTINCT source_file) AS landed_files, CAST(1 AS BIGINT) AS stored_files
FROM landed
WHERE (source_file, loaded_at) IN (SELECT source_file, max(loaded_at) FROM landed GROUP BY 1)
GROUP BY 1
"""
