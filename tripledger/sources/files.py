"""Writing results as Parquet and CSV, and reading them back.

Every write replaces the folder's earlier contents.  CSV can be written with
Spark's defaults, or with ``LOSSLESS_CSV`` options under which text, NULLs,
empty strings, microsecond timestamps and doubles all read back unchanged.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that round-trip every value of a flat table:
# - NULL is written as \N and an empty string as "" (quoted), so the two differ;
# - quotes inside values are doubled, and values may span lines;
# - no white space is trimmed on either side;
# - timestamps keep microseconds, and zoned timestamps keep their offset.
# A text value equal to the NULL token itself (\N) cannot be told apart from
# NULL, so writing one fails.
LOSSLESS_CSV_WRITE = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
LOSSLESS_CSV_READ = {
    **LOSSLESS_CSV_WRITE,
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}

# Values may span lines, so a lossless file is read by one task and must stay of bounded size.
LOSSLESS_ROWS_PER_FILE = 250_000

_CACHE_PARTITIONING_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def sink_parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def _guard_null_token(df: DataFrame) -> DataFrame:
    """Fail, rather than write a value that would read back as NULL: a text
    value equal to the NULL token.  Checked inside the writing projection."""
    token = LOSSLESS_CSV_WRITE["nullValue"]
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            message = F.lit(f"column {field.name} holds the CSV NULL token {token}; it cannot be written losslessly")
            c = F.when(c == F.lit(token), F.raise_error(message).cast("string")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def sink_csv_overwrite(df: DataFrame, path: str, lossless: bool = True, partition_by: str | None = None) -> None:
    """Replace ``path`` with ``df`` as CSV with a header row.

    ``lossless=True`` (the default) uses ``LOSSLESS_CSV_WRITE`` and fails if a
    text value equals the NULL token.  ``lossless=False`` uses Spark's CSV
    defaults (millisecond timestamps, trimmed padding, empty strings read back
    as NULL).  A lossless file holds at most ``LOSSLESS_ROWS_PER_FILE`` rows, as
    one task reads it whole.  With ``partition_by`` only the folders of the values in ``df`` are
    replaced.
    """
    if lossless:
        writer = _guard_null_token(df).write.mode("overwrite").options(**LOSSLESS_CSV_WRITE)
        writer = writer.option("maxRecordsPerFile", LOSSLESS_ROWS_PER_FILE)
    else:
        writer = df.write.mode("overwrite").option("header", "true")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``sink_csv_overwrite`` back in ``schema``."""
    return spark.read.schema(schema).options(**LOSSLESS_CSV_READ).csv(path)


def output_path(root: str, name: str, fmt: str) -> str:
    return f"{root.rstrip('/')}/{name}_{fmt}"


@contextmanager
def adaptive_cached_plans(spark: SparkSession):
    """Let adaptive execution coalesce the partitions of cached results.

    Without it a small persisted result keeps one partition per shuffle
    partition and is written as that many tiny files.
    """
    previous = spark.conf.get(_CACHE_PARTITIONING_CONF, None)
    spark.conf.set(_CACHE_PARTITIONING_CONF, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_CACHE_PARTITIONING_CONF)
        else:
            spark.conf.set(_CACHE_PARTITIONING_CONF, previous)


def write_both_formats(df: DataFrame, root: str, name: str) -> None:
    """Persist ``df``, write its Parquet and CSV copies, release it."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sink_parquet_overwrite(cached, output_path(root, name, "parquet"))
        sink_csv_overwrite(cached, output_path(root, name, "csv"))
    finally:
        cached.unpersist()


def publish_dual_format(df: DataFrame, root: str, name: str) -> None:
    """Write one result to ``<root>/<name>_parquet`` and ``<root>/<name>_csv``.

    The result is computed once: it is persisted (memory, spilling to disk)
    for the two writes and released afterwards.  If ``df`` is sorted, both
    copies are sorted when their part files are read in name order.
    """
    with adaptive_cached_plans(df.sparkSession):
        write_both_formats(df, root, name)


def publish_many(results: dict[str, DataFrame], root: str, parallel: int = 4) -> None:
    """``publish_dual_format`` for several results, submitted as concurrent Spark jobs.

    Each result's small final stages are short; running the results side by
    side keeps executors busy while one of them waits on its last tasks.
    The first failure is raised after the others finish.
    """
    if not results:
        return
    spark = next(iter(results.values())).sparkSession
    with adaptive_cached_plans(spark), ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(write_both_formats, df, root, name) for name, df in results.items()]
        for future in futures:
            future.result()


def read_published(
    spark: SparkSession, root: str, name: str, fmt: str, schema: T.StructType
) -> DataFrame:
    """Read one published copy back (``fmt`` is ``parquet`` or ``csv``)."""
    path = output_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return read_csv_table(spark, path, schema)
