"""The four reports and their lookup-role variants against their SQL statements."""

import pytest

from tests.sql_check import assert_same_rows
from tripledger import jobs
from tripledger.plans import reports

CASES = {
    "long_trips": (jobs.long_trips, reports.LONG_TRIPS_SQL),
    "avg_fare_by_zone": (jobs.avg_fare_by_zone, reports.AVG_FARE_BY_ZONE_SQL),
    "avg_fare_by_dropoff_zone": (jobs.avg_fare_by_dropoff_zone, reports.AVG_FARE_BY_DROPOFF_ZONE_SQL),
    "revenue_by_borough": (jobs.revenue_by_borough, reports.REVENUE_BY_BOROUGH_SQL),
    "revenue_by_pickup_borough": (jobs.revenue_by_pickup_borough, reports.REVENUE_BY_PICKUP_BOROUGH_SQL),
    "max_tip_per_day": (jobs.max_tip_per_day, reports.MAX_TIP_PER_DAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, medium_dir, name):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, medium_dir), sql, medium_dir) > 0


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)
