"""Physical plan shapes: pushdown, pruning, pre-aggregation and broadcast."""

import contextlib
import io

from tripledger import jobs
from tripledger.plans import reports
from tripledger.operators.deliveries import current_rows
from tripledger.operators.lookup import lookup_fits_broadcast


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _trip_scan(plan: str) -> str:
    """The formatted details of the trips Parquet scan."""
    for block in plan.split("\n\n"):
        if "Scan parquet" in block and "trips.parquet" in block:
            return block
    raise AssertionError(plan)


def test_long_trip_filters_reach_the_scan(spark, small_dir):
    scan = _trip_scan(_plan(reports.long_trips(jobs.trips_table(spark, small_dir))))
    assert "GreaterThan(passenger_count,2)" in scan
    assert "GreaterThan(trip_distance,5.0)" in scan


def test_grouped_reports_read_two_columns_and_aggregate_before_joining(spark, small_dir):
    plan = _plan(reports.revenue_by_borough(jobs.trips_table(spark, small_dir), jobs.zones_table(spark, small_dir)))
    scan = _trip_scan(plan)
    assert "ReadSchema: struct<DOLocationID:int,total_amount:double>" in scan
    tree = plan.split("\n\n")[0]
    # the trip side is aggregated (partial, shuffle, final) below the join
    join_at = tree.index("Join")
    assert tree.count("HashAggregate", join_at) >= 2


def test_row_level_lookup_is_broadcast_after_a_size_check(spark, small_dir):
    assert lookup_fits_broadcast(jobs.zones_table(spark, small_dir))
    plan = _plan(jobs.trips_with_pickup_zone(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<trip_id:bigint,PULocationID:int>" in _trip_scan(plan)


def test_size_check_rejects_large_inputs(spark):
    assert not lookup_fits_broadcast(spark.range(1000), max_rows=100)
    assert not lookup_fits_broadcast(spark.range(10), max_bytes=16)


def test_current_rows_do_not_shuffle_trips_by_file(spark, small_dir):
    plan = _plan(current_rows(jobs.trips_table(spark, small_dir)))
    assert "Window" not in plan
    assert "LeftSemi" in plan


def test_no_python_udfs_in_reports(spark, small_dir):
    for job in (jobs.avg_fare_by_dropoff_zone, jobs.zone_pair_trip_counts, jobs.landing_audit, jobs.hourly_pickups):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stored_deliveries_read_only_the_landed_files(spark, small_dir, scratch):
    from tripledger.operators.deliveries import latest_deliveries
    from tripledger.operators.lookup import bounded_broadcast
    from tripledger.sources import landing

    trips = jobs.trips_table(spark, small_dir)
    table = scratch + "/table"
    landing.ingest_landing_files(spark, trips, table)
    landed = bounded_broadcast(latest_deliveries(trips.where("source_file LIKE 'trips_2025-03%'")))
    plan = _plan(landing.stored_deliveries(spark, table, landed))
    assert "dynamicpruningexpression" in plan


def test_lookup_too_large_to_broadcast_joins_by_shuffle_with_same_rows(spark, medium_dir, monkeypatch):
    from tests.sql_check import assert_same_rows
    from tripledger.operators import lookup
    from tripledger.plans import summaries

    monkeypatch.setattr(lookup, "BROADCAST_MAX_ROWS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.trips_with_pickup_zone(spark, medium_dir)
        plan = _plan(df)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert_same_rows(df, summaries.TRIPS_WITH_PICKUP_ZONE_SQL, medium_dir)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
