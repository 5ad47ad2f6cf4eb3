"""Publishing the four reports, exporting them, and the scheduled report run.

* ``publish_reports`` writes each report as ``<name>_parquet`` and
  ``<name>_csv`` under one root, each sorted as its report requires, and
  returns (report, format, row_count) read back from every output.
* ``report_run`` runs the reports on the current delivery of every landed
  file and publishes them.
* ``report_all_months`` does the same over both file generations.
* ``export_results`` copies published results to another root, replacing each
  destination folder whole and sorting each copy again.

Failures propagate as exceptions, so a ``spark-submit`` run ends with a
failure status; a rerun overwrites every output folder and so leaves exactly
the rerun's outputs.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.deliveries import current_rows, latest_deliveries
from tripledger.operators.lookup import bounded_broadcast
from tripledger.plans import reports
from tripledger.sources.files import publish_many, read_published

FORMATS = ("parquet", "csv")

# The order each published report is sorted in.
REPORT_ORDER = {
    "q1_long_trips": lambda: [F.col("duration_minutes").desc_nulls_last()],
    "q2_avg_fare_by_zone": lambda: [F.col("average_fare").desc_nulls_last(), F.col("Zone"), F.col("Borough")],
    "q3_revenue_by_borough": lambda: [F.col("total_revenue").desc_nulls_last(), F.col("Borough")],
    "q4_max_tip_per_day": lambda: [F.col("date").asc_nulls_first()],
}


def published_counts(spark: SparkSession, root: str, schemas: dict) -> DataFrame:
    """(report, format, row_count) for every output under ``root``, read back lazily."""
    parts = []
    for name, schema in schemas.items():
        for fmt in FORMATS:
            back = read_published(spark, root, name, fmt, schema)
            parts.append(
                back.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("report"), F.lit(fmt).alias("format"), "row_count"
                )
            )
    return reduce(DataFrame.unionByName, parts)


def publish_reports(trips: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """Compute and publish the four reports under ``root``; return the read-back counts."""
    spark = trips.sparkSession
    results = {name: build(trips, zones) for name, build in reports.REPORTS.items()}
    publish_many(results, root)
    return published_counts(spark, root, {name: df.schema for name, df in results.items()})


@contextmanager
def shared_deliveries(*tables: DataFrame):
    """The latest-delivery list of each table, computed once and cached.

    Four reports read the current rows; without this each would scan the
    delivery columns again.  The list has one row per landed file; it is
    broadcast when its measured size allows, else joined with a shuffle.
    """
    cached = [latest_deliveries(t).persist() for t in tables]
    try:
        yield [bounded_broadcast(c) for c in cached]
    finally:
        for c in cached:
            c.unpersist()


def report_run(trips: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """The scheduled job: reports on the current delivery of each landed file."""
    with shared_deliveries(trips) as (latest,):
        return publish_reports(current_rows(trips, latest), zones, root)


def report_all_months(
    trips: DataFrame, archive: DataFrame, zones: DataFrame, root: str
) -> DataFrame:
    """Reports over both file generations, current deliveries only.

    ``archive`` must already be in the trips layout (see
    ``sources.tables.conform_trips``).
    """
    with shared_deliveries(trips, archive) as (latest, latest_archive):
        both = current_rows(trips, latest).unionByName(current_rows(archive, latest_archive))
        return publish_reports(both, zones, root)


def _in_report_order(name: str, df: DataFrame) -> DataFrame:
    """Sorted as published; the trip id, where there is one, spreads equal durations over tasks."""
    ties = ["trip_id"] if name == "q1_long_trips" and "trip_id" in df.columns else []
    return df.orderBy(*REPORT_ORDER[name](), *ties)


def _overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """Whether one folder lies in the other, however the two paths are written."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def qualified(path: str) -> str:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return os.path.normpath(folder.getFileSystem(conf).makeQualified(folder).toString()) + os.sep

    a, b = qualified(a), qualified(b)
    return a.startswith(b) or b.startswith(a)


def export_results(
    spark: SparkSession, source_root: str, destination_root: str, names=tuple(REPORT_ORDER)
) -> DataFrame:
    """Copy published results to ``destination_root`` in both formats.

    Each destination folder is replaced whole; folders with other names stay.
    Each copy is sorted again, because reading part files back does not keep
    their order.  Refuses a destination overlapping the source.
    """
    if _overlaps(spark, source_root, destination_root):
        raise ValueError(f"destination {destination_root} overlaps source {source_root}")
    results = {
        name: _in_report_order(name, spark.read.parquet(f"{source_root.rstrip('/')}/{name}_parquet"))
        for name in names
    }
    publish_many(results, destination_root)
    return published_counts(spark, destination_root, {name: df.schema for name, df in results.items()})


def published_rows(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Both copies of one published result with a ``format`` column."""
    return reduce(
        DataFrame.unionByName,
        [read_published(spark, root, name, fmt, schema).withColumn("format", F.lit(fmt)) for fmt in FORMATS],
    )


def _count_sql(current: str) -> str:
    """SQL giving (report, format, row_count) of the four reports over ``current`` trips."""
    counts = {
        "q1_long_trips": "SELECT count(*) FROM cur WHERE passenger_count > 2 AND trip_distance > 5",
        "q2_avg_fare_by_zone": "SELECT count(*) FROM (SELECT DISTINCT Zone, Borough FROM cur JOIN zones_keyed ON PULocationID = location_id)",
        "q3_revenue_by_borough": "SELECT count(*) FROM (SELECT DISTINCT Borough FROM cur JOIN zones_keyed ON DOLocationID = location_id)",
        "q4_max_tip_per_day": "SELECT count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) + max(CASE WHEN tpep_pickup_datetime IS NULL THEN 1 ELSE 0 END) FROM cur",
    }
    body = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, '{fmt}' AS format, CAST(({sql}) AS BIGINT) AS row_count"
        for name, sql in counts.items()
        for fmt in FORMATS
    )
    return f"WITH {reports.ZONES_KEYED_SQL.strip()},\ncur AS ({current})\n{body}\n"


CURRENT_TRIPS_SQL = """
SELECT * FROM trips
WHERE (source_file, loaded_at) IN (SELECT source_file, max(loaded_at) FROM trips GROUP BY 1)"""

CURRENT_ALL_MONTHS_SQL = """
SELECT passenger_count, trip_distance, PULocationID, DOLocationID, tpep_pickup_datetime FROM trips
WHERE (source_file, loaded_at) IN (SELECT source_file, max(loaded_at) FROM trips GROUP BY 1)
UNION ALL
SELECT passenger_count, trip_distance, PULocationID, DOLocationID, tpep_pickup_datetime FROM trips_archive
WHERE (source_file, loaded_at) IN (SELECT source_file, max(loaded_at) FROM trips_archive GROUP BY 1)"""

REPORT_RUN_SQL = _count_sql(CURRENT_TRIPS_SQL)
EXPORT_RESULTS_SQL = REPORT_RUN_SQL
REPORT_ALL_MONTHS_SQL = _count_sql(CURRENT_ALL_MONTHS_SQL)

PUBLISH_DUAL_FORMAT_SQL = f"""
SELECT *, 'parquet' AS format FROM ({reports.REVENUE_BY_BOROUGH_SQL})
UNION ALL
SELECT *, 'csv' AS format FROM ({reports.REVENUE_BY_BOROUGH_SQL})
"""
