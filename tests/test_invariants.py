"""Invariants that hold for any input."""

from tripledger import jobs
from tripledger.plans import reports, summaries
from tripledger.sources.tables import TRIP_SCHEMA


def test_revenue_counts_add_up_to_the_dropoff_join(spark, medium_dir):
    trips, zones = jobs.trips_table(spark, medium_dir), jobs.zones_table(spark, medium_dir)
    total = sum(r.trip_count for r in reports.revenue_by_borough(trips, zones).collect())
    assert total == summaries.trips_with_zone(trips, zones, "dropoff").count()


def test_results_do_not_depend_on_the_session_time_zone(spark, medium_dir):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    def snapshot(job):
        df = job(spark, medium_dir)
        cols = [
            F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields
        ]
        return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())

    picked = (jobs.hourly_pickups, jobs.landing_audit, jobs.csv_lossless_roundtrip, jobs.trip_times)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [snapshot(job) for job in picked]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = [snapshot(job) for job in picked]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == local
