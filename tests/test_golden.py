"""Hand-computed results on a small fixture, including row order.

The trips sit on and around the filter thresholds, cross midnight, carry
sub-second times, a refund, a drop-off before the pick-up, an unknown zone
and NULLs.  The lookup has ids shared across boroughs, a duplicated id, NULL
names, an unused id and a malformed id.  It is read from a CSV file with a
header, as the lookup is delivered.
"""

import datetime as dt
import os

import pytest

from tripledger.plans import publish, reports
from tripledger.sources.tables import read_zones

T = dt.datetime

TRIPS = [
    (1, T(2025, 1, 1, 8), T(2025, 1, 1, 8, 30), 3, 6.0, 1, 2, 20.0, 4.0, 24.0),
    (2, T(2025, 1, 1, 9), T(2025, 1, 1, 9, 10), 2, 9.0, 1, 3, 10.0, 1.0, 11.0),
    (3, T(2025, 1, 1, 10), T(2025, 1, 1, 10, 20), 4, 5.0, 3, 5, 30.0, 0.0, 30.0),
    (4, T(2025, 1, 1, 23, 50), T(2025, 1, 2, 0, 35, 30), 5, 12.0, 4, 1, 50.0, 9.5, 59.5),
    (5, T(2025, 1, 2, 7, 0, 0, 900000), T(2025, 1, 2, 7, 1, 0, 100000), 3, 5.1, 2, 6, -8.0, 0.0, -8.0),
    (6, T(2025, 1, 2, 12), T(2025, 1, 2, 11, 55), 6, 7.0, 99, 4, 15.0, 2.0, 17.0),
    (7, T(2025, 1, 3, 6), None, 3, 8.0, 5, 1, None, None, None),
    (8, None, None, None, 20.0, 6, None, 12.0, 3.0, 15.0),
]
TRIP_DDL = (
    "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, PULocationID int, DOLocationID int, "
    "fare_amount double, tip_amount double, total_amount double"
)
ZONES_CSV = """LocationID,Borough,Zone
1,North,Alpha
2,North,Beta
3,South,Alpha
4,South,Alpha
5,East,Gamma
5,East,Gamma
6,,
7,West,Delta
x,West,Broken
"""


@pytest.fixture()
def fixture(spark, scratch):
    path = os.path.join(scratch, "taxi_zone_lookup.csv")
    with open(path, "w") as f:
        f.write(ZONES_CSV)
    return spark.createDataFrame(TRIPS, TRIP_DDL), read_zones(spark, path)


def test_lookup_read_as_text(fixture):
    _, zones = fixture
    assert zones.dtypes == [("LocationID", "string"), ("Borough", "string"), ("Zone", "string")]
    assert zones.count() == 9


def test_long_trips(fixture):
    trips, _ = fixture
    got = [(r.trip_id, r.duration_minutes) for r in reports.long_trips(trips).collect()]
    assert got == [(4, 45.5), (1, 30.0), (5, 1.0), (6, -5.0), (7, None)]


def test_avg_fare_by_zone(fixture):
    trips, zones = fixture
    got = [tuple(r) for r in reports.avg_fare_by_zone(trips, zones).collect()]
    assert got == [
        ("Alpha", "South", 40.0),
        ("Alpha", "North", 15.0),
        (None, None, 12.0),
        ("Beta", "North", -8.0),
        ("Gamma", "East", None),
    ]


def test_revenue_by_borough(fixture):
    trips, zones = fixture
    got = [tuple(r) for r in reports.revenue_by_borough(trips, zones).collect()]
    assert got == [("North", 83.5, 3), ("East", 60.0, 2), ("South", 28.0, 2), (None, -8.0, 1)]


def test_max_tip_per_day(fixture):
    trips, _ = fixture
    got = [tuple(r) for r in reports.max_tip_per_day(trips).collect()]
    assert got == [
        (None, 3.0),
        (dt.date(2025, 1, 1), 9.5),
        (dt.date(2025, 1, 2), 2.0),
        (dt.date(2025, 1, 3), None),
    ]


def test_publish_reports_writes_eight_outputs_under_one_root(spark, fixture, scratch):
    trips, zones = fixture
    root = os.path.join(scratch, "out")
    counts = {(r.report, r.format): r.row_count for r in publish.publish_reports(trips, zones, root).collect()}
    assert sorted(os.listdir(root)) == sorted(f"{n}_{f}" for n in reports.REPORTS for f in ("parquet", "csv"))
    assert counts[("q1_long_trips", "csv")] == 5 and counts[("q2_avg_fare_by_zone", "parquet")] == 5
    assert counts[("q3_revenue_by_borough", "csv")] == 4 and counts[("q4_max_tip_per_day", "csv")] == 4
    # a rerun replaces every output
    again = {(r.report, r.format): r.row_count for r in publish.publish_reports(trips.where("trip_id < 5"), zones, root).collect()}
    assert again[("q1_long_trips", "parquet")] == 2 and again[("q1_long_trips", "csv")] == 2


def test_long_trips_tie_break(spark):
    same = [(t, T(2025, 1, 1, 8), T(2025, 1, 1, 8, 10), 3, 6.0, 1, 1, 1.0, 0.0, 1.0) for t in (5, 3, 9, 1)]
    df = spark.createDataFrame(same, TRIP_DDL).repartition(3)
    got = [r.trip_id for r in reports.long_trips(df, tie_break=("trip_id",)).collect()]
    assert got == [1, 3, 5, 9]


def test_largest_tip_ties_pick_the_smallest_trip(spark):
    from tripledger.plans import summaries

    day = T(2025, 1, 1, 8)
    rows = [
        (t, day, day, 1, 1.0, 1, 1, 1.0, tip, 1.0)
        for t, tip in ((9, 5.0), (4, 5.0), (4, 5.0), (2, 1.0), (7, None), (1, -0.0))
    ] + [(3, None, None, 1, 1.0, 1, 1, 1.0, 99.0, 1.0)]
    df = spark.createDataFrame(rows, TRIP_DDL).repartition(3)
    got = [tuple(r) for r in summaries.largest_tip_trip_per_day(df).collect()]
    assert got == [(dt.date(2025, 1, 1), 4, 5.0)]


def test_lookup_format_can_be_named(spark, scratch):
    folder = os.path.join(scratch, "lookup")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0"), "w") as f:
        f.write(ZONES_CSV)
    zones = read_zones(spark, folder, "csv")
    assert zones.count() == 9 and zones.columns == ["LocationID", "Borough", "Zone"]
    with pytest.raises(ValueError):
        read_zones(spark, folder, "json")
