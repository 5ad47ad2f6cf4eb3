"""Named jobs over a folder of tables.

Each job takes a session and a data folder holding ``trips.parquet``,
``trips_archive.parquet`` and ``zones.parquet`` (the zone lookup's text
columns), and returns the result as a DataFrame without collecting it.  Jobs
that publish files write below ``session.work_dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.deliveries import current_rows
from tripledger.plans import approx, clean, compact, fares, forecast, history, operations, publish, quality, reports, summaries
from tripledger.session import work_dir
from tripledger.sources import files, landing, tables
from tripledger.sources.tables import read_trips, read_zones, table_path
from tripledger.streaming import jobs as stream_jobs
from tripledger.streaming import merge


def trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "trips"))


def archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "trips_archive"))


def zones_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, "zones"))


# --- the four reports and their variants ------------------------------------
# The four standard reports publish both formats, as a scheduled run does;
# their lookup-role variants only return the result.


def published_report(spark: SparkSession, name: str, result: DataFrame) -> DataFrame:
    """Publish a report as ``<name>_parquet`` and ``<name>_csv`` in a fresh folder
    and return the Parquet copy read back."""
    root = work_dir(spark, name)
    files.publish_dual_format(result, root, name)
    return files.read_published(spark, root, name, "parquet", result.schema)


def long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    result = reports.long_trips(trips_table(spark, data_dir))
    return published_report(spark, "q1_long_trips", result)


def avg_fare_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    result = reports.avg_fare_by_zone(trips_table(spark, data_dir), zones_table(spark, data_dir))
    return published_report(spark, "q2_avg_fare_by_zone", result)


def avg_fare_by_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_fare_by_zone(
        trips_table(spark, data_dir), zones_table(spark, data_dir), role="dropoff"
    )


def revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    result = reports.revenue_by_borough(trips_table(spark, data_dir), zones_table(spark, data_dir))
    return published_report(spark, "q3_revenue_by_borough", result)


def revenue_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_borough(
        trips_table(spark, data_dir), zones_table(spark, data_dir), role="pickup"
    )


def max_tip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    result = reports.max_tip_per_day(trips_table(spark, data_dir))
    return published_report(spark, "q4_max_tip_per_day", result)


# --- summaries ---------------------------------------------------------------


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.borough_flows(trips_table(spark, data_dir), zones_table(spark, data_dir))


def zone_pair_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.zone_pair_trip_counts(trips_table(spark, data_dir))


def daily_revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_revenue_by_borough(
        trips_table(spark, data_dir), zones_table(spark, data_dir)
    )


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_trip_summary(trips_table(spark, data_dir))


def monthly_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_trip_summary(
        trips_table(spark, data_dir), archive_table(spark, data_dir)
    )


def long_trips_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.long_trips_by_pickup_zone(
        trips_table(spark, data_dir), zones_table(spark, data_dir)
    )


def avg_duration_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.avg_duration_by_pickup_zone(
        trips_table(spark, data_dir), zones_table(spark, data_dir)
    )


def largest_tip_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.largest_tip_trip_per_day(trips_table(spark, data_dir))


def top_pickup_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_pickup_zones_per_day(trips_table(spark, data_dir))


def hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.hourly_pickups(trips_table(spark, data_dir))


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.trip_durations(trips_table(spark, data_dir))


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.trips_with_zone(trips_table(spark, data_dir), zones_table(spark, data_dir))


def trips_with_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.trips_with_zone(
        trips_table(spark, data_dir), zones_table(spark, data_dir), role="dropoff"
    )


# --- loading and audits ------------------------------------------------------


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landing_audit(trips_table(spark, data_dir))


def landing_audit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landing_audit_by_month(trips_table(spark, data_dir), archive_table(spark, data_dir))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_changes(trips_table(spark, data_dir))


def unmatched_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_zone_trips(trips_table(spark, data_dir), zones_table(spark, data_dir))


def zone_lookup_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.zone_lookup_problems(zones_table(spark, data_dir))


def load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_zone_lookup(zones_table(spark, data_dir))


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_trip_files(
        spark, [table_path(data_dir, "trips"), table_path(data_dir, "trips_archive")]
    )


def check_trip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.check_trip_schema(
        spark,
        {"trips": trips_table(spark, data_dir), "trips_archive": archive_table(spark, data_dir)},
    )


def clean_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, root = trips_table(spark, data_dir), work_dir(spark, "clean-trips")
    clean.write_clean_table(trips, root)
    return clean.read_labelled_trips(spark, root, clean.label_trips(trips).schema)


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.peak_trips_in_progress(trips_table(spark, data_dir))


def shared_ride_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.shared_ride_savings(trips_table(spark, data_dir))


# --- how reports changed, and what a trip should cost ---------------------------


def report_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    empty = spark.read.parquet(table_path(data_dir, "empty_deliveries"))
    path = work_dir(spark, "run-history")
    history.record_runs(history.run_counts(trips_table(spark, data_dir), zones_table(spark, data_dir), empty), path)
    return history.report_run_history(spark, path)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.report_restatements(trips_table(spark, data_dir), zones_table(spark, data_dir))


def estimate_fares(spark: SparkSession, data_dir: str, first_day: str = "2025-07-01") -> DataFrame:
    """Learn from the trips before ``first_day``, store the model, and estimate all later trips."""
    trips, path = trips_table(spark, data_dir), work_dir(spark, "fare-model")
    start = F.lit(first_day).cast("timestamp_ntz")
    fares.save_model(fares.learn_fares(trips.where(F.col("tpep_pickup_datetime") < start)), path)
    later = trips.where((F.col("tpep_pickup_datetime") >= start) & F.col("fare_amount").isNotNull())
    return fares.estimate_fares(later, fares.load_model(spark, path)).select("trip_id", "fare_amount", "expected_fare")


def forecast_pickups(spark: SparkSession, data_dir: str, month: date = date(2025, 12, 1)) -> DataFrame:
    return forecast.forecast_pickups(clean.clean_trips(trips_table(spark, data_dir)), month)


# --- approximate statistics ----------------------------------------------------


def approx_median_fare_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_fare_by_zone(trips_table(spark, data_dir), zones_table(spark, data_dir))


def approx_duration_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles_by_borough(
        trips_table(spark, data_dir), zones_table(spark, data_dir)
    )


def approx_distinct_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_trips_per_day(trips_table(spark, data_dir))


# --- publishing, export and loading jobs that write files --------------------


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.report_run(
        trips_table(spark, data_dir), zones_table(spark, data_dir), work_dir(spark, "reports")
    )


def report_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = tables.conform_landed_trips(archive_table(spark, data_dir), "trips_archive")
    return publish.report_all_months(
        trips_table(spark, data_dir), archive, zones_table(spark, data_dir),
        work_dir(spark, "reports-all-months"),
    )


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    source = work_dir(spark, "reports")
    publish.report_run(trips_table(spark, data_dir), zones_table(spark, data_dir), source)
    return publish.export_results(spark, source, work_dir(spark, "export"))


def publish_dual_format(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "publish")
    result = reports.revenue_by_borough(trips_table(spark, data_dir), zones_table(spark, data_dir))
    files.publish_dual_format(result, root, "q3_revenue_by_borough")
    return publish.published_rows(spark, root, "q3_revenue_by_borough", result.schema)


def csv_lossless_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "trips-csv")
    files.sink_csv_overwrite(trips_table(spark, data_dir), path)
    return files.read_csv_table(spark, path, tables.TRIP_SCHEMA)


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    table = work_dir(spark, "trip-table")
    landed = trips_table(spark, data_dir)
    empty = spark.read.parquet(table_path(data_dir, "empty_deliveries"))
    landing.ingest_landing_files(spark, landed, table, delivered=empty)
    landing.ingest_landing_files(spark, landed, table, delivered=empty)  # a repeated load changes nothing
    return landing.read_trip_table(spark, table)


def compact_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, archive, path = trips_table(spark, data_dir), archive_table(spark, data_dir), work_dir(spark, "trips-by-month")
    landed = trips.unionByName(tables.conform_landed_trips(archive, "trips_archive"))
    compact.compact_trips(current_rows(landed), path, compact.stored_row_bytes(trips, archive))
    return compact.stored_months(compact.read_compact_trips(spark, path))


# --- streaming ----------------------------------------------------------------
# The trip table's folder is read as a landing folder; only files named
# trips.parquet are taken.


def _trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_jobs.trip_stream(spark, data_dir, "trips.parquet")


def stream_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-long-trips")
    stream_jobs.stream_long_trips(_trip_stream(spark, data_dir), f"{root}/result", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/result")


def stream_revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-revenue")
    stream_jobs.stream_revenue_by_borough(
        _trip_stream(spark, data_dir), zones_table(spark, data_dir), f"{root}/result", f"{root}/checkpoint"
    )
    return spark.read.parquet(f"{root}/result")


def stream_max_tip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-max-tip")
    stream_jobs.stream_max_tip_per_day(_trip_stream(spark, data_dir), f"{root}/result", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/result")


def stream_hourly_pickups_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-hourly")
    stream_jobs.stream_hourly_pickups_watermarked(
        _trip_stream(spark, data_dir), f"{root}/result", f"{root}/checkpoint"
    )
    return spark.read.parquet(f"{root}/result")


def stream_ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-ingest")
    stream_jobs.stream_ingest_landing(
        spark, _trip_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint"
    )
    return landing.read_trip_table(spark, f"{root}/table")


def merge_daily_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "daily-tips")
    merge.merge_daily_tips_stream(spark, _trip_stream(spark, data_dir), f"{root}/state", f"{root}/checkpoint")
    return merge.read_daily(spark, f"{root}/state")


# --- single operations ----------------------------------------------------------


def passengers_above(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.passengers_above(trips_table(spark, data_dir))


def long_multi_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.long_multi_passenger(trips_table(spark, data_dir))


def with_duration_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.with_duration_column(trips_table(spark, data_dir))


def zone_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.zone_key_matches(trips_table(spark, data_dir), zones_table(spark, data_dir))


def avg_fare_per_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.avg_fare_per_zone_pair(trips_table(spark, data_dir), zones_table(spark, data_dir))


def revenue_per_dropoff_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.revenue_per_dropoff_id(trips_table(spark, data_dir))


def trips_per_dropoff_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.trips_per_dropoff_id(trips_table(spark, data_dir))


def dropoff_id_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.dropoff_id_summary(trips_table(spark, data_dir))


def max_tip_per_pickup_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.max_tip_per_pickup_hour_of_day(trips_table(spark, data_dir))


def trips_by_distance_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.trips_by_distance_descending(trips_table(spark, data_dir))


def trips_by_pickup_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.trips_by_pickup_ascending(trips_table(spark, data_dir))


def trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.trip_times(trips_table(spark, data_dir))


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "parquet-overwrite")
    return operations.overwrite_then_read(spark, trips_table(spark, data_dir), path, "parquet")


def csv_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "csv-overwrite")
    return operations.overwrite_then_read(spark, trips_table(spark, data_dir), path, "csv")
