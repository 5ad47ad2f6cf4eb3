"""Loading landed trip files into the trip table.

The trip table is Parquet partitioned by ``source_file``: one folder per
landed file, so a re-delivered file replaces exactly its own folder with a
dynamic partition overwrite and every other file stays untouched.  Each
delivery is identified by (``source_file``, ``loaded_at``); only the latest
delivery of a file is kept, and a delivery older than the one already stored is
skipped.  A delivery may arrive as several landed files, at different times:
each stored row remembers the landed file it came from, so another part adds
its rows to the folder, and loading the same part again replaces them with the
same rows.
Rows loaded without a part are the whole delivery: they replace its parts, and
its parts add nothing to them.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripledger.operators.deliveries import latest_deliveries
from tripledger.operators.lookup import bounded_broadcast
from tripledger.sources.tables import TRIP_SCHEMA, conform_landed_trips, read_layouts

#: About how many rows a task writes, and the most tasks: up to this number Spark deals rows without sorting them first.
TASK_ROWS = 250_000
MOST_TASKS = 200

# Characters Spark escapes as %XX in partition folder names.
_PARTITION_ESCAPES = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(0x20)} | {"\x7f"}


def partition_folder(column: str, value: str) -> str:
    """Folder name Spark gives a string partition value."""
    escaped = "".join(f"%{ord(ch):02X}" if ch in _PARTITION_ESCAPES else ch for ch in value)
    return f"{column}={escaped}"


def read_landing_folder(
    spark: SparkSession, landing_dir: str, file_pattern: str = "*.parquet"
) -> tuple[DataFrame, DataFrame]:
    """Rows and deliveries of a landing folder of Parquet trip files.

    Files that do not carry ``source_file`` and ``loaded_at`` get them from
    their metadata: the file name and its modification time.  The delivery
    list comes from a file listing (``binaryFile`` without reading contents),
    so it includes files that hold no rows, whose delivery then empties
    their file in the trip table.
    """
    rows = spark.read.option("pathGlobFilter", file_pattern).parquet(landing_dir)
    return _with_delivery(rows), _landed_files(spark, landing_dir, file_pattern)


def _with_delivery(rows: DataFrame) -> DataFrame:
    """Rows with ``source_file`` and ``loaded_at``, from the files' metadata where not stored."""
    names = {c.lower() for c in rows.columns}
    if "source_file" not in names:
        rows = rows.withColumn("source_file", F.col("_metadata.file_name"))
    if "loaded_at" not in names:
        rows = rows.withColumn("loaded_at", F.col("_metadata.file_modification_time"))
    return rows


def _landed_files(spark: SparkSession, landing_dir: str, file_pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", file_pattern)
        .load(landing_dir)
        .select(
            F.regexp_extract("path", r"([^/]+)$", 1).alias("source_file"),
            F.col("modificationTime").alias("loaded_at"),
        )
    )


def read_landing_generations(
    spark: SparkSession, landing_dir: str, file_patterns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Rows (in the trips layout) and deliveries of a landing folder holding
    several file generations, chosen by file-name patterns.

    Files are grouped by stored schema and each group is converted on its own.
    Fails if a file lacks a column that the reports read.
    """
    rows = [
        conform_landed_trips(_with_delivery(layout), landing_dir)
        for pattern in file_patterns
        for layout in read_layouts(spark, landing_dir, pattern)
    ]
    listings = [_landed_files(spark, landing_dir, pattern) for pattern in file_patterns]
    return reduce(DataFrame.unionByName, rows), reduce(DataFrame.unionByName, listings)


# Stored beside the trips columns: the landed file that a row came from, where it is known.
PART_COLUMN = "_landed_part"
STORED_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField(PART_COLUMN, T.StringType())])


def read_trip_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored trip table in the trips layout (``source_file`` comes from the folders)."""
    return spark.read.schema(TRIP_SCHEMA).parquet(table_path).select(*TRIP_SCHEMA.fieldNames())


DELIVERY_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)


def manifest_path(table_path: str) -> str:
    """Where the table records the delivery each file holds (hidden from table reads)."""
    return f"{table_path.rstrip('/')}/_deliveries"


def landed_parts(rows: DataFrame) -> DataFrame:
    """The deliveries of ``rows``, the landed files they came from, and how many ``rows`` each of these files has."""
    return rows.groupBy("source_file", "loaded_at", PART_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def stored_parts(spark: SparkSession, table_path: str, files: DataFrame) -> DataFrame | None:
    """The landed files that the stored rows of ``files`` came from; None if no table yet.

    Rows loaded as a whole delivery have an empty name there.
    """
    schema = T.StructType([*DELIVERY_SCHEMA, T.StructField(PART_COLUMN, T.StringType())])
    try:
        table = spark.read.schema(schema).parquet(table_path)
        table.schema  # resolves the path
    except AnalysisException:
        return None
    table = table.withColumn(PART_COLUMN, F.coalesce(PART_COLUMN, F.lit("")))
    return landed_parts(table.join(files, "source_file", "left_semi"))


def stored_deliveries(
    spark: SparkSession, table_path: str, files: DataFrame | None = None, parts: DataFrame | None = None
) -> DataFrame | None:
    """(source_file, loaded_at) of the delivery each stored file holds; None if no table yet.

    Read from the table's delivery manifest, which also records deliveries
    that held no rows, and from its rows, which a load stopped before it wrote
    the manifest may have left newer.  With
    ``files`` (a table with a ``source_file`` column, broadcast when its size
    allows) only those files' folders are read: the semi-join on the
    partition column lets Spark prune every other folder.  ``parts`` may pass
    the rows' ``stored_parts``, so that the rows are not read again.
    """
    found = []
    for path in (manifest_path(table_path), table_path):
        if path == table_path and parts is not None:
            found.append(parts.select("source_file", "loaded_at"))
            continue
        try:
            table = spark.read.schema(DELIVERY_SCHEMA).parquet(path).select("source_file", "loaded_at")
            table.schema  # resolves the path
            found.append(table)
        except AnalysisException:
            continue
    if not found:
        return None
    table = reduce(DataFrame.unionByName, found)
    if files is not None:
        table = table.join(files, "source_file", "left_semi")
    return latest_deliveries(table)


def ingest_landing_files(
    spark: SparkSession,
    landed: DataFrame,
    table_path: str,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Load landed rows into the partitioned trip table at ``table_path``.

    ``landed`` holds trip rows with ``source_file`` and ``loaded_at``.
    ``delivered`` optionally lists (source_file, loaded_at) of every landed
    delivery, including deliveries of files that arrived with no rows; such
    a delivery empties its file's folder.  Returns the deliveries written.
    """
    whole = PART_COLUMN not in landed.columns
    if whole:
        landed = landed.withColumn(PART_COLUMN, F.lit(""))
    # The landed rows are read once for this short list, and then only to be written.
    parts = landed_parts(landed).persist()
    deliveries = parts.select("source_file", "loaded_at")
    if delivered is not None:
        deliveries = delivered.select("source_file", "loaded_at").unionByName(deliveries)
    deliveries = latest_deliveries(deliveries).persist()
    files = bounded_broadcast(deliveries)
    held = None if whole else stored_parts(spark, table_path, files)
    if held is not None:
        held = held.persist()
    stored = stored_deliveries(spark, table_path, files, held)
    if stored is not None:
        newer = deliveries.alias("n").join(
            stored.alias("s"),
            (F.col("n.source_file") == F.col("s.source_file"))
            & (F.col("s.loaded_at") > F.col("n.loaded_at")),
            "left_anti",
        )
    else:
        newer = deliveries
    landed_rows = parts.groupBy("source_file", "loaded_at").agg(F.sum("rows").alias("rows"))
    newer = newer.join(landed_rows, ["source_file", "loaded_at"], "left")
    if held is not None:
        newer = newer.join(_stored_state(held, deliveries, parts), "source_file", "left")
    # Materialised (and its lineage cut) before the table it was computed
    # from is rewritten, so it never re-reads a stale file listing.
    newer = newer.checkpoint()
    try:
        if held is None:
            _write_rows(landed, newer, table_path, "overwrite")
        else:
            # A delivery that is stored whole gets nothing from its parts.
            changed = newer.where(~F.coalesce("complete", F.lit(False)))
            replaced = F.coalesce("replaced", F.lit(False))
            if not changed.where(replaced).isEmpty():
                # Rows that other parts of the same deliveries brought before.
                before = spark.read.schema(STORED_SCHEMA).parquet(table_path)
                before = before.join(bounded_broadcast(parts), ["source_file", "loaded_at", PART_COLUMN], "left_anti")
                rows = landed.select(*before.columns).unionByName(before)
                whole_files = changed.where(replaced).withColumn("rows", F.col("rows") + F.col("kept"))
                _write_rows(rows, whole_files, table_path, "overwrite")
            # The other folders keep all that they hold, so their new rows are added without reading it.
            _write_rows(landed, changed.where(~replaced), table_path, "append")
        if delivered is not None:
            _empty_replaced_files(spark, newer, parts, table_path)
        # Recorded last: a run stopped before this point is redone in full.
        (
            newer.select("source_file", "loaded_at")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file")
            .parquet(manifest_path(table_path))
        )
        return newer.select("source_file", "loaded_at")
    finally:
        for listed in (parts, deliveries, held):
            if listed is not None:
                listed.unpersist()


def _stored_state(held: DataFrame, deliveries: DataFrame, parts: DataFrame) -> DataFrame:
    """What a load finds in each stored file: whether the delivery is there as a whole
    (``complete``), whether rows have to go (``replaced``), because they belong to
    another delivery or to a landed file that is loaded again, and how many are ``kept``."""
    landed = deliveries.select("source_file", F.col("loaded_at").alias("landed_at"))
    again = parts.select("source_file", "loaded_at", PART_COLUMN, F.lit(True).alias("again"))
    same = F.col("loaded_at").eqNullSafe(F.col("landed_at"))
    goes = ~same | F.coalesce("again", F.lit(False))
    return (
        held.join(landed, "source_file")
        .join(again, ["source_file", "loaded_at", PART_COLUMN], "left")
        .groupBy("source_file")
        .agg(
            F.bool_or(same & (F.col(PART_COLUMN) == "")).alias("complete"),
            F.bool_or(goes).alias("replaced"),
            F.sum(F.when(goes, 0).otherwise(F.col("rows"))).alias("kept"),
        )
    )


def _write_rows(rows: DataFrame, deliveries: DataFrame, table_path: str, mode: str) -> None:
    """Add the ``rows`` of ``deliveries`` to the folders of their files, or replace what these folders hold."""
    (
        _in_small_tasks(rows, deliveries).write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(table_path)
    )


def _in_small_tasks(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The ``rows`` of ``deliveries`` in tasks of about ``TASK_ROWS`` rows, each with few source files.

    A task sorts its rows by file before it writes them.  A large file is
    spread over several tasks.  ``deliveries`` says how many ``rows`` each one
    has, so the trips need not be counted or sampled first.
    """
    total = deliveries.agg(F.sum("rows")).first()[0] or 0
    tasks = max(1, min(MOST_TASKS, ceil(total / TASK_ROWS)))
    # Files lie one after another, and each row takes a place within its file. The window sees one row per file.
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    listed = deliveries.where("rows > 0").select(
        "source_file", "loaded_at", F.col("rows").alias("_rows"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_start")
    )
    rows = rows.join(bounded_broadcast(listed), ["source_file", "loaded_at"])
    if tasks == 1:
        return rows.select(*STORED_SCHEMA.fieldNames())
    place = F.col("_start") + F.pmod(F.xxhash64("trip_id", "tpep_pickup_datetime", "total_amount"), F.col("_rows"))
    task = F.floor(place * tasks / total).cast("int").alias("_task")
    return rows.select(*STORED_SCHEMA.fieldNames(), task).repartitionById(tasks, "_task").drop("_task")


def _empty_replaced_files(
    spark: SparkSession, newer: DataFrame, parts: DataFrame, table_path: str
) -> None:
    """Overwrite the folder of each file whose newest delivery holds no rows with an
    empty part.  Such deliveries are rare, and the list is one row per file."""
    empty = newer.join(parts.select("source_file"), "source_file", "left_anti")
    names = [r.source_file for r in empty.select("source_file").distinct().toLocalIterator()]
    nothing = spark.createDataFrame([], TRIP_SCHEMA).drop("source_file")
    for name in names:
        nothing.write.mode("overwrite").parquet(
            f"{table_path.rstrip('/')}/{partition_folder('source_file', name)}"
        )
