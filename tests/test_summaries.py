"""Summary queries against their SQL statements, on regular and odd rows."""

import pytest

from tests.sql_check import assert_same_rows
from tripledger import jobs
from tripledger.plans import summaries as s

CASES = {
    "borough_flows": (jobs.borough_flows, s.BOROUGH_FLOWS_SQL),
    "zone_pair_trip_counts": (jobs.zone_pair_trip_counts, s.ZONE_PAIR_TRIP_COUNTS_SQL),
    "daily_revenue_by_borough": (jobs.daily_revenue_by_borough, s.DAILY_REVENUE_BY_BOROUGH_SQL),
    "daily_trip_summary": (jobs.daily_trip_summary, s.DAILY_TRIP_SUMMARY_SQL),
    "monthly_trip_summary": (jobs.monthly_trip_summary, s.MONTHLY_TRIP_SUMMARY_SQL),
    "long_trips_by_pickup_zone": (jobs.long_trips_by_pickup_zone, s.LONG_TRIPS_BY_PICKUP_ZONE_SQL),
    "avg_duration_by_pickup_zone": (jobs.avg_duration_by_pickup_zone, s.AVG_DURATION_BY_PICKUP_ZONE_SQL),
    "largest_tip_trip_per_day": (jobs.largest_tip_trip_per_day, s.LARGEST_TIP_TRIP_PER_DAY_SQL),
    "top_pickup_zones_per_day": (jobs.top_pickup_zones_per_day, s.TOP_PICKUP_ZONES_PER_DAY_SQL),
    "hourly_pickups": (jobs.hourly_pickups, s.HOURLY_PICKUPS_SQL),
    "trip_durations": (jobs.trip_durations, s.TRIP_DURATIONS_SQL),
    "trips_with_pickup_zone": (jobs.trips_with_pickup_zone, s.TRIPS_WITH_PICKUP_ZONE_SQL),
    "trips_with_dropoff_zone": (jobs.trips_with_dropoff_zone, s.TRIPS_WITH_DROPOFF_ZONE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_summary_matches_sql(spark, medium_dir, name):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, medium_dir), sql, medium_dir) > 0


@pytest.mark.parametrize("name", sorted(CASES))
def test_summary_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)
