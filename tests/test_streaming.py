"""Streaming jobs over a landing folder, across batches, restarts and re-deliveries.

Each streaming result is compared with the batch job computing the same
thing over all rows landed so far.
"""

import datetime as dt
import glob
import os
import shutil
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.deliveries import current_rows
from tripledger.plans import reports
from tripledger.sources import landing, tables
from tripledger.streaming import jobs as sj
from tripledger.streaming import merge

UTC = dt.timezone.utc


def _delivery(spark, rows, source_file, day):
    """Trip rows (trip_id, pickup, tip, total, DOLocationID, passengers, distance) of one delivery."""
    loaded = dt.datetime(2025, 2, day, tzinfo=UTC)
    data = [
        (tid, pickup, pickup and pickup + dt.timedelta(minutes=20), tip, total, do, 1, pax, dist, source_file, loaded)
        for tid, pickup, tip, total, do, pax, dist in rows
    ]
    df = spark.createDataFrame(
        data,
        "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "tip_amount double, total_amount double, DOLocationID int, PULocationID int, passenger_count bigint, "
        "trip_distance double, source_file string, loaded_at timestamp",
    )
    return tables.conform_trips(df)


def _land(spark, df, landing_dir, name, scratch):
    """Write one delivery as a single Parquet file in the landing folder."""
    tmp = os.path.join(scratch, "tmp-" + name)
    df.coalesce(1).write.parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(landing_dir, name + ".parquet"))


def _rows(df, order):
    """Rows sorted by the ``order`` columns, then by all columns (NULLs last)."""
    def key(r):
        lead = [r[i] for i in order] + list(r)
        return tuple((v is None, str(v) if v is not None else "") for v in lead)
    return sorted((tuple(r) for r in df.collect()), key=key)


@pytest.fixture()
def landed(spark, scratch):
    day1 = dt.datetime(2025, 1, 1, 8)
    day2 = dt.datetime(2025, 1, 2, 9)
    first = [
        _delivery(spark, [(1, day1, 5.0, 20.0, 1, 3, 6.0), (2, day1, 9.0, 30.0, 2, 1, 1.0)], "trips_2025-01_000.parquet", 1),
        _delivery(spark, [(3, day2, 2.0, 10.0, 1, 4, 7.5), (4, None, 1.0, 5.0, 3, 3, 9.0)], "trips_2025-01_001.parquet", 1),
    ]
    later = [
        # re-delivery of the first file: trip 2 (the day's top tip) is gone, trip 1 lowered
        _delivery(spark, [(1, day1, 4.0, 19.0, 1, 3, 6.0)], "trips_2025-01_000.parquet", 5),
        _delivery(spark, [(5, dt.datetime(2024, 12, 31, 23), 3.0, 12.0, 2, 5, 11.0)], "trips_2025-01_002.parquet", 5),
    ]
    # an older delivery of the first file arriving last must change nothing
    stale = [_delivery(spark, [(9, day1, 99.0, 99.0, 1, 9, 99.0)], "trips_2025-01_000.parquet", 3)]
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    return landing_dir, first, later, stale


def _run_in_three_landings(spark, scratch, landed, run):
    landing_dir, first, later, stale = landed
    everything = []
    for n, wave in enumerate((first, later, stale)):
        for i, df in enumerate(wave):
            _land(spark, df, landing_dir, f"w{n}_{i}", scratch)
            everything.append(df)
        run(sj.trip_stream(spark, landing_dir, files_per_batch=1))
    all_rows = everything[0]
    for df in everything[1:]:
        all_rows = all_rows.unionByName(df)
    return all_rows


def test_stream_ingest_keeps_current_rows(spark, scratch, landed):
    table, ck = scratch + "/table", scratch + "/ck"
    all_rows = _run_in_three_landings(
        spark, scratch, landed, lambda s: sj.stream_ingest_landing(spark, s, table, ck)
    )
    got = _rows(landing.read_trip_table(spark, table), [0])
    want = _rows(current_rows(all_rows), [0])
    assert got == want
    assert [r[0] for r in got] == [1, 3, 4, 5]


def test_merge_daily_tips_follows_redeliveries(spark, scratch, landed):
    root, ck = scratch + "/state", scratch + "/ck"
    all_rows = _run_in_three_landings(
        spark, scratch, landed, lambda s: merge.merge_daily_tips_stream(spark, s, root, ck)
    )
    got = _rows(merge.read_daily(spark, root), [0])
    want = _rows(reports.max_tip_per_day(current_rows(all_rows)), [0])
    assert got == want
    assert (dt.date(2025, 1, 1), 4.0) in got


def test_merging_a_batch_twice_changes_nothing(spark, scratch, landed):
    _, first, later, _ = landed
    root = scratch + "/state"
    batch = first[0].unionByName(first[1])
    merge.merge_delivery_batch(spark, batch, root, 0)
    once = _rows(merge.read_daily(spark, root), [0])
    merge.merge_delivery_batch(spark, batch, root, 0)
    merge.merge_delivery_batch(spark, batch, root, 1)
    assert _rows(merge.read_daily(spark, root), [0]) == once


def test_running_aggregates_match_batch(spark, scratch, landed):
    zones = spark.createDataFrame([("1", "North", "A"), ("2", "South", "B"), ("2", "South", "B2")],
                                  "LocationID string, Borough string, Zone string")
    rev, tip, longs = scratch + "/rev", scratch + "/tip", scratch + "/long"

    def run(stream):
        sj.stream_revenue_by_borough(stream, zones, rev, scratch + "/ck1")
        sj.stream_max_tip_per_day(stream, tip, scratch + "/ck2")
        sj.stream_long_trips(stream, longs, scratch + "/ck3")

    all_rows = _run_in_three_landings(spark, scratch, landed, run)
    assert _rows(spark.read.parquet(rev), [0]) == _rows(reports.revenue_by_borough(all_rows, zones), [0])
    assert _rows(spark.read.parquet(tip), [0]) == _rows(reports.max_tip_per_day(all_rows), [0])
    assert _rows(spark.read.parquet(longs), [0]) == _rows(reports.long_trips(all_rows), [0])


def test_hourly_pickups_close_hours_and_drop_late_rows(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    base = dt.datetime(2025, 1, 1, 10, 15)
    out, ck = scratch + "/hourly", scratch + "/ck"
    waves = [
        [(1, base, 1.0, 10.0, 1, 1, 1.0), (2, base + dt.timedelta(minutes=10), 1.0, 5.0, 1, 1, 1.0)],
        [(3, base + dt.timedelta(hours=5), 1.0, 7.0, 1, 1, 1.0)],
        # arrives after the watermark has passed 10:00, so it is dropped
        [(4, base, 1.0, 100.0, 1, 1, 1.0), (5, base + dt.timedelta(hours=9), 1.0, 1.0, 1, 1, 1.0)],
    ]
    for n, rows in enumerate(waves):
        _land(spark, _delivery(spark, rows, f"f{n}", 1), landing_dir, f"w{n}", scratch)
        sj.stream_hourly_pickups_watermarked(sj.trip_stream(spark, landing_dir), out, ck, lateness="1 hour")
    got = {(r.hour_start, r.PULocationID): (r.trip_count, r.total_revenue) for r in spark.read.parquet(out).collect()}
    assert got[(dt.datetime(2025, 1, 1, 10), 1)] == (2, 15.0)
    assert (dt.datetime(2025, 1, 1, 15), 1) in got
    assert (dt.datetime(2025, 1, 1, 19), 1) not in got  # still open


@pytest.mark.parametrize(
    "name",
    ["stream_long_trips", "stream_revenue_by_borough", "stream_max_tip_per_day", "stream_ingest_landing", "merge_daily_tips"],
)
def test_registered_streams_on_odd_rows(spark, data_root, name):
    from tests.sql_check import assert_same_rows
    from tripledger import jobs
    from tripledger.plans import publish

    sql = {
        "stream_long_trips": reports.LONG_TRIPS_SQL,
        "stream_revenue_by_borough": reports.REVENUE_BY_BOROUGH_SQL,
        "stream_max_tip_per_day": reports.MAX_TIP_PER_DAY_SQL,
        "stream_ingest_landing": publish.CURRENT_TRIPS_SQL,
        "merge_daily_tips": merge.MERGE_DAILY_TIPS_SQL,
    }[name]
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, odd), sql, odd)


def test_merge_interrupted_before_daily_write_recovers_on_replay(spark, scratch, landed, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    _, first, later, _ = landed
    root = scratch + "/state"
    merge.merge_delivery_batch(spark, first[0].unionByName(first[1]), root, 0)
    redelivery = later[0].unionByName(later[1])

    real_parquet = DataFrameWriter.parquet

    def failing_parquet(self, path, *args, **kwargs):
        if path.endswith("/daily"):
            raise RuntimeError("executor lost")  # made up for the test: a failure mid-merge
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing_parquet)
    with pytest.raises(RuntimeError):
        merge.merge_delivery_batch(spark, redelivery, root, 1)
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)
    merge.merge_delivery_batch(spark, redelivery, root, 1)  # the stream replays batch 1

    every = first[0].unionByName(first[1]).unionByName(redelivery)
    want = _rows(reports.max_tip_per_day(current_rows(every)), [0])
    assert _rows(merge.read_daily(spark, root), [0]) == want


def test_a_wrong_clock_closes_no_hour(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    base = dt.datetime(2025, 1, 20, 10, 15)
    far = dt.datetime(2031, 1, 1)
    waves = [[(1, base, 1.0, 1.0, 1, 1, 1.0), (2, far, 1.0, 1.0, 1, 1, 1.0)], [(3, base, 1.0, 1.0, 1, 1, 1.0)]]
    out, ck = scratch + "/hourly", scratch + "/ck"
    for n, rows in enumerate(waves):
        _land(spark, _delivery(spark, rows, f"f{n}", 1), landing_dir, f"w{n}", scratch)
        sj.stream_hourly_pickups_watermarked(sj.trip_stream(spark, landing_dir), out, ck)
    later = _delivery(spark, [(9, dt.datetime(2025, 5, 1), 1.0, 1.0, 2, 1, 1.0)], "f9", 1)
    later = later.withColumn("loaded_at", F.timestamp_seconds(F.lit(1_750_000_000)))
    _land(spark, later, landing_dir, "w9", scratch)
    sj.stream_hourly_pickups_watermarked(sj.trip_stream(spark, landing_dir), out, ck)
    got = {r.hour_start: r.trip_count for r in spark.read.parquet(out).collect()}
    assert got == {dt.datetime(2025, 1, 20, 10): 2, far: 1}


def test_deliveries_in_several_files_and_batches(spark, scratch):
    """Each delivery lies in three files, one file per batch; then everything is streamed again."""
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    day = dt.datetime(2025, 1, 5, 12)
    first = [(i, day + dt.timedelta(days=i % 3), float(i), 10.0, 1, 3, 6.0) for i in range(9)]
    second = [(i, day + dt.timedelta(days=i % 2), float(i) / 2, 11.0, 1, 3, 6.0) for i in range(6)]
    landed = []
    for delivery, rows in ((1, first), (2, second)):
        for part in range(3):
            landed.append(_delivery(spark, rows[part::3], "trips_2025-01_000.parquet", delivery))
            _land(spark, landed[-1], landing_dir, f"d{delivery}-{part}", scratch)
    everything = reduce(DataFrame.unionByName, landed)
    for attempt in ("ck1", "ck2"):
        stream = sj.trip_stream(spark, landing_dir, files_per_batch=1)
        sj.stream_ingest_landing(spark, stream, f"{scratch}/table", f"{scratch}/{attempt}")
        merge.merge_daily_tips_stream(spark, stream, f"{scratch}/state", f"{scratch}/{attempt}-tips")
        current = current_rows(everything)
        assert _rows(landing.read_trip_table(spark, f"{scratch}/table"), [0]) == _rows(current, [0])
        assert _rows(merge.read_daily(spark, f"{scratch}/state"), [0]) == _rows(reports.max_tip_per_day(current), [0])


def test_further_parts_leave_stored_rows_where_they_are(spark, scratch):
    """A delivery's next part is added to its folder; a part that comes again replaces its own rows only."""
    table, day = f"{scratch}/table", dt.datetime(2025, 1, 5, 12)

    def load(ids, part, delivery=1):
        rows = _delivery(spark, [(n, day, 1.0, 9.0, 1, 3, 6.0) for n in ids], "trips_2025-01_000.parquet", delivery)
        landing.ingest_landing_files(spark, rows.withColumn(landing.PART_COLUMN, F.lit(part)), table)
        stored = sorted(r.trip_id for r in landing.read_trip_table(spark, table).collect())
        return stored, set(glob.glob(f"{table}/source_file=*/*.parquet"))

    trips, first = load([1, 2, 2], "a")
    assert trips == [1, 2, 2]
    trips, both = load([3], "b")
    assert trips == [1, 2, 2, 3] and first < both
    # As after a stop in the middle of writing: only some rows of the part are there when it is loaded again.
    assert load([3, 4], "b")[0] == [1, 2, 2, 3, 4]
    assert load([7], "c", delivery=2)[0] == [7]
    assert load([1, 2, 2], "a")[0] == [7]
