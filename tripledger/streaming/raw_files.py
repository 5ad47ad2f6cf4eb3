"""A trip table kept current from raw monthly files as they are uploaded.

Every upload lands as a file of its own below the landing folder, for example
in a subfolder per upload; a later upload of the same file name replaces the
earlier one.  The stream follows the folder's listing, not the files' rows, so
each file is read with the schema it stores.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.sources.tables import TRIP_SCHEMA, conform_landed_trips, group_layouts

UPLOADED_SCHEMA = T.StructType([f for f in TRIP_SCHEMA if f.name != "loaded_at"])
LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def upload_stream(spark: SparkSession, landing: str, pattern: str = "*.parquet", files_per_batch: int = 100) -> DataFrame:
    """(path, modificationTime) of uploaded files, oldest first; contents are not read."""
    reader = spark.readStream.format("binaryFile").schema(LISTING_SCHEMA).option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", files_per_batch).load(landing).select("path", "modificationTime")


def store_uploads(spark: SparkSession, uploads: DataFrame, landing: str, table_path: str) -> None:
    """Replace the rows of every uploaded file name by those of its last upload in ``uploads``.

    The list holds one row per file, as many as a batch may have.  Fails,
    naming file and column, if a file lacks a column that a report reads.
    """
    name = F.regexp_extract("path", r"([^/]+)$", 1).alias("name")
    last = uploads.groupBy(name).agg(F.max(F.struct("modificationTime", "path")).alias("last")).select("name", "last.path").collect()
    if not last:
        return
    parts = [
        conform_landed_trips(layout.withColumn("source_file", F.col("_metadata.file_name")), landing, UPLOADED_SCHEMA)
        for layout in group_layouts(spark, [quote(r["path"], safe=":/") for r in last], landing)
    ]
    rows = reduce(DataFrame.unionByName, parts)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file")
    writer.parquet(table_path)
    filled = {r[0] for r in rows.select("source_file").distinct().toLocalIterator()}
    for upload in last:
        if upload["name"] not in filled:
            # An upload without rows leaves none of the earlier ones.
            rows.limit(0).drop("source_file").write.mode("overwrite").parquet(f"{table_path}/source_file={upload['name']}")


def stream_raw_files(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str,
    pattern: str = "*.parquet", files_per_batch: int = 100, available_now: bool = True,
):
    """Keep the table at ``table_path`` current; after a stop, go on with the same ``checkpoint``.

    A batch that is run again writes the same rows in the same place.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        store_uploads(spark, batch, landing, table_path)

    writer = upload_stream(spark, landing, pattern, files_per_batch).writeStream
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(store)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_uploaded_trips(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(UPLOADED_SCHEMA).parquet(table_path).select(*UPLOADED_SCHEMA.fieldNames())


# The rows of each file's last delivery, in one layout.
UPLOADED_TRIPS_SQL = """
SELECT * EXCLUDE (loaded_at) FROM trips
WHERE (source_file, loaded_at) IN (SELECT source_file, max(loaded_at) FROM trips GROUP BY 1)
UNION ALL BY NAME
SELECT * EXCLUDE (loaded_at) FROM trips_archive
WHERE (source_file, loaded_at) IN (SELECT source_file, max(loaded_at) FROM trips_archive GROUP BY 1)
"""
