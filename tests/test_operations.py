"""Single operations against their SQL statements, and sort order checks."""

import pytest

from tests.sql_check import assert_same_rows
from tripledger import jobs
from tripledger.plans import operations as o

CASES = {
    "passengers_above": (jobs.passengers_above, o.PASSENGERS_ABOVE_SQL),
    "long_multi_passenger": (jobs.long_multi_passenger, o.LONG_MULTI_PASSENGER_SQL),
    "with_duration_column": (jobs.with_duration_column, o.WITH_DURATION_COLUMN_SQL),
    "zone_key_matches": (jobs.zone_key_matches, o.ZONE_KEY_MATCHES_SQL),
    "avg_fare_per_zone_pair": (jobs.avg_fare_per_zone_pair, o.AVG_FARE_PER_ZONE_PAIR_SQL),
    "revenue_per_dropoff_id": (jobs.revenue_per_dropoff_id, o.REVENUE_PER_DROPOFF_ID_SQL),
    "trips_per_dropoff_id": (jobs.trips_per_dropoff_id, o.TRIPS_PER_DROPOFF_ID_SQL),
    "dropoff_id_summary": (jobs.dropoff_id_summary, o.DROPOFF_ID_SUMMARY_SQL),
    "max_tip_per_pickup_hour_of_day": (jobs.max_tip_per_pickup_hour_of_day, o.MAX_TIP_PER_PICKUP_HOUR_OF_DAY_SQL),
    "trips_by_distance_descending": (jobs.trips_by_distance_descending, o.TRIPS_BY_DISTANCE_DESCENDING_SQL),
    "trips_by_pickup_ascending": (jobs.trips_by_pickup_ascending, o.TRIPS_BY_PICKUP_ASCENDING_SQL),
    "trip_times": (jobs.trip_times, o.TRIP_TIMES_SQL),
    "parquet_overwrite": (jobs.parquet_overwrite, o.OVERWRITE_THEN_READ_SQL),
    "csv_overwrite": (jobs.csv_overwrite, o.OVERWRITE_THEN_READ_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, small_dir), sql, small_dir) > 0


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)


def test_sorts_put_nulls_where_asked(spark, data_root):
    odd = f"{data_root}/odd"
    desc = [r.trip_distance for r in jobs.trips_by_distance_descending(spark, odd).collect()]
    known = [d for d in desc if d is not None]
    assert known == sorted(known, reverse=True) and all(d is None for d in desc[len(known):])
    asc = [r.tpep_pickup_datetime for r in jobs.trips_by_pickup_ascending(spark, odd).collect()]
    nulls = sum(1 for t in asc if t is None)
    assert nulls > 0 and all(t is None for t in asc[:nulls]) and asc[nulls:] == sorted(asc[nulls:])
