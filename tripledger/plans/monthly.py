"""The four reports on each month's raw trip files.

All files lie in one folder as they were uploaded; the month is the YYYY-MM in
a file's name, and column types may differ from file to file.  Each report is
computed once for all given months, with the month as one more group, and
published in folders of that month, so a run replaces its own months only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions.money import exact_mean, exact_sum, money_partials, money_total
from tripledger.functions.time import calendar_date, duration_minutes
from tripledger.operators.filters import long_trip_condition
from tripledger.operators.lookup import aggregate_by_zone
from tripledger.plans.quality import FILE_MONTH_PATTERN
from tripledger.plans.reports import DURATION_SQL, ZONES_KEYED_SQL, money_sql
from tripledger.sources.files import adaptive_cached_plans, output_path, sink_csv_overwrite
from tripledger.sources.tables import TRIP_SCHEMA, conform_landed_trips, read_layouts

#: The figure of each report that its months are summed up by.
MEASURES = {
    "q1_long_trips": "duration_minutes",
    "q2_avg_fare_by_zone": "average_fare",
    "q3_revenue_by_borough": "total_revenue",
    "q4_max_tip_per_day": "max_tip",
}
RAW_SCHEMA = T.StructType([f for f in TRIP_SCHEMA if f.name not in ("source_file", "loaded_at")])


def read_monthly_files(spark: SparkSession, folder: str, months: list[str] | None = None) -> DataFrame:
    """The rows of raw trip files with the ``file_month`` of their name.

    Fails, naming the file, if one lacks a column that a report reads.
    ``months`` picks files by the month in their name (``["2024-03"]``).
    """
    pattern = "*{" + ",".join(months) + "}*" if months else "*"
    month = F.regexp_extract(F.col("_metadata.file_name"), FILE_MONTH_PATTERN, 1)
    layouts = [
        conform_landed_trips(
            layout.withColumn("file_month", month), folder, T.StructType([*RAW_SCHEMA, T.StructField("file_month", T.StringType())])
        )
        for layout in read_layouts(spark, folder, pattern)
    ]
    return reduce(DataFrame.unionByName, layouts)


def monthly_reports(trips: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """The four reports with a leading ``file_month``, each month sorted as the report is."""
    month = F.col("file_month")
    long = trips.where(long_trip_condition()).withColumn("duration_minutes", duration_minutes())
    fares = aggregate_by_zone(
        trips, zones, "pickup", {**money_partials("fare_amount", "fare"), "fares": F.count("fare_amount")},
        ["Zone", "Borough"], lambda: {"average_fare": exact_mean(money_total("fare"), F.sum("fares"))}, [month],
    )
    revenue = aggregate_by_zone(
        trips, zones, "dropoff", {**money_partials("total_amount", "revenue"), "trips": F.count(F.lit(1))},
        ["Borough"], lambda: {"total_revenue": money_total("revenue"), "trip_count": F.sum("trips")}, [month],
    )
    tips = trips.groupBy(month, calendar_date().alias("date")).agg(F.max("tip_amount").alias("max_tip"))
    return {
        "q1_long_trips": long.orderBy(month, F.col("duration_minutes").desc_nulls_last(), "trip_id"),
        "q2_avg_fare_by_zone": fares.orderBy(month, F.col("average_fare").desc_nulls_last(), "Zone", "Borough"),
        "q3_revenue_by_borough": revenue.orderBy(month, F.col("total_revenue").desc_nulls_last(), "Borough"),
        "q4_max_tip_per_day": tips.orderBy(month, F.col("date").asc_nulls_first()),
    }


def _month_folder(root: str, name: str, fmt: str, month: str) -> str:
    return f"{output_path(root, name, fmt)}/file_month={month}"


def publish_monthly_reports(trips: DataFrame, zones: DataFrame, root: str) -> list[str]:
    """Publish the reports of all months in ``trips`` and return these months.

    Every report is written as ``<root>/<report>_parquet/file_month=<month>`` and
    ``<report>_csv/...``.  Folders of these months are replaced, also where a
    report has no rows; those of other months stay as they are.
    """
    months = sorted(r[0] for r in trips.select("file_month").distinct().toLocalIterator())
    with adaptive_cached_plans(trips.sparkSession):
        for name, result in monthly_reports(trips, zones).items():
            cached = result.persist()
            try:
                writer = cached.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_month")
                writer.parquet(output_path(root, name, "parquet"))
                sink_csv_overwrite(cached, output_path(root, name, "csv"), partition_by="file_month")
                filled = {r[0] for r in cached.select("file_month").distinct().toLocalIterator()}
                nothing = cached.drop("file_month").limit(0)
                for month in months:
                    if month not in filled:
                        nothing.write.mode("overwrite").parquet(_month_folder(root, name, "parquet", month))
                        sink_csv_overwrite(nothing, _month_folder(root, name, "csv", month))
            finally:
                cached.unpersist()
    return months


def report_monthly_files(
    spark: SparkSession, folder: str, zones: DataFrame, root: str, months: list[str] | None = None
) -> DataFrame:
    """Publish each month's reports and return (file_month, report, row_count, measure_total), read back.

    Empty reports are listed too.  Other ``months`` in the folder or among the
    outputs do not matter.
    """
    trips = read_monthly_files(spark, folder, months)
    done = publish_monthly_reports(trips, zones, root)
    asked = spark.createDataFrame([(m, name) for m in done for name in MEASURES], "file_month string, report string")
    parts = []
    for name, measure in MEASURES.items():
        schema = f"{measure} double, file_month string"
        rows = spark.read.schema(schema).parquet(output_path(root, name, "parquet"))
        total = F.sum(measure) if name == "q1_long_trips" else exact_sum(measure)
        parts.append(rows.groupBy("file_month").agg(F.count(F.lit(1)).alias("row_count"), total.alias("measure_total")).withColumn("report", F.lit(name)))
    found = asked.join(reduce(DataFrame.unionByName, parts), ["file_month", "report"], "left")
    return found.select("file_month", "report", F.coalesce("row_count", F.lit(0)).alias("row_count"), "measure_total")


def _monthly_files_sql() -> str:
    columns = "passenger_count, trip_distance, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, tip_amount, total_amount"
    files = " UNION ALL ".join(
        f"""SELECT regexp_extract(source_file, '\\d{{4}}-\\d{{2}}') AS file_month, {columns} FROM {table}
  WHERE (source_file, loaded_at) IN (SELECT source_file, max(loaded_at) FROM {table} GROUP BY 1)"""
        for table in ("trips", "trips_archive")
    )
    return f"""
WITH {ZONES_KEYED_SQL.strip()},
files AS ({files}),
results AS (
  SELECT file_month, 'q1_long_trips' AS report, {DURATION_SQL} AS measure FROM files WHERE passenger_count > 2 AND trip_distance > 5
  UNION ALL
  SELECT file_month, 'q2_avg_fare_by_zone', {money_sql('fare_amount')} / nullif(count(fare_amount), 0)
  FROM files JOIN zones_keyed ON PULocationID = location_id GROUP BY file_month, Zone, Borough
  UNION ALL
  SELECT file_month, 'q3_revenue_by_borough', {money_sql('total_amount')}
  FROM files JOIN zones_keyed ON DOLocationID = location_id GROUP BY file_month, Borough
  UNION ALL
  SELECT file_month, 'q4_max_tip_per_day', max(tip_amount) FROM files GROUP BY file_month, CAST(tpep_pickup_datetime AS DATE)),
asked AS (SELECT DISTINCT file_month, report FROM files
  CROSS JOIN (VALUES ('q1_long_trips'), ('q2_avg_fare_by_zone'), ('q3_revenue_by_borough'), ('q4_max_tip_per_day')) r(report))
SELECT file_month, report, count(r.found) AS row_count, sum(measure) AS measure_total
FROM asked LEFT JOIN (SELECT *, 1 AS found FROM results) r USING (file_month, report) GROUP BY ALL
"""


REPORT_MONTHLY_FILES_SQL = _monthly_files_sql()
