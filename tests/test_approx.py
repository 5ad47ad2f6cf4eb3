"""Approximate statistics checked against exact brute-force answers from DuckDB."""

import bisect
import math

import pytest

from tests.sql_check import duckdb_rows
from tripledger import jobs
from tripledger.plans.reports import DURATION_SQL, ZONES_KEYED_SQL


def _rank_ok(sorted_values, value, q, slack=0.01):
    """``value`` occupies some position within slack*n of q*n in the sorted values."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi - 1)
    return abs(nearest - target) <= slack * n + 1


def _groups(sql, data_dir):
    _, rows = duckdb_rows(sql, data_dir)
    groups = {}
    for *key, value in rows:
        groups.setdefault(tuple(key), []).append(value)
    return groups


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_median_fare_rank_bound(spark, data_dir):
    sql = f"""WITH {ZONES_KEYED_SQL}
    SELECT Zone, Borough, fare_amount FROM trips JOIN zones_keyed ON PULocationID = location_id"""
    groups = _groups(sql, data_dir)
    result = jobs.approx_median_fare_by_zone(spark, data_dir).collect()
    assert len(result) == len(groups)
    for r in result:
        values = groups[(r.Zone, r.Borough)]
        assert r.trip_count == len(values)
        known = sorted(v for v in values if v is not None)
        if not known:
            assert r.median_fare is None
        else:
            assert _rank_ok(known, r.median_fare, 0.5), (r, len(known))


def test_duration_quantiles_rank_bound(spark, data_dir):
    sql = f"""WITH {ZONES_KEYED_SQL}
    SELECT Borough, {DURATION_SQL} FROM trips JOIN zones_keyed ON PULocationID = location_id"""
    groups = _groups(sql, data_dir)
    result = jobs.approx_duration_quantiles_by_borough(spark, data_dir).collect()
    assert len(result) == len(groups)
    for r in result:
        known = sorted(v for v in groups[(r.Borough,)] if v is not None)
        assert r.duration_count == len(known)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not known:
                assert got is None
            else:
                assert _rank_ok(known, got, q), (r, q)


def test_distinct_trips_within_five_percent(spark, data_dir):
    sql = """SELECT CAST(tpep_pickup_datetime AS DATE), count(*), count(DISTINCT trip_id)
             FROM trips GROUP BY 1"""
    _, rows = duckdb_rows(sql, data_dir)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    result = jobs.approx_distinct_trips_per_day(spark, data_dir).collect()
    assert len(result) == len(exact)
    for r in result:
        rows_, distinct = exact[r.date]
        assert r.row_count == rows_
        assert math.isclose(r.distinct_trips, distinct, rel_tol=0.05), (r, distinct)
