"""Publishing, export, CSV round trip and landing ingest."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same_rows
from tripledger import jobs
from tripledger.plans import publish
from tripledger.sources import files, landing, tables

CASES = {
    "report_run": (jobs.report_run, publish.REPORT_RUN_SQL),
    "export_results": (jobs.export_results, publish.EXPORT_RESULTS_SQL),
    "report_all_months": (jobs.report_all_months, publish.REPORT_ALL_MONTHS_SQL),
    "publish_dual_format": (jobs.publish_dual_format, publish.PUBLISH_DUAL_FORMAT_SQL),
    "csv_lossless_roundtrip": (jobs.csv_lossless_roundtrip, tables.TRIPS_AS_STORED_SQL),
    "ingest_landing_files": (jobs.ingest_landing_files, publish.CURRENT_TRIPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, small_dir), sql, small_dir) > 0


@pytest.mark.parametrize("name", ["csv_lossless_roundtrip", "ingest_landing_files", "report_run"])
def test_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)


def _part_rows(spark, path, schema, fmt):
    """Rows of every part file, reading parts in name order."""
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    rows = []
    for p in parts:
        full = os.path.join(path, p)
        if fmt == "parquet":
            rows.extend(spark.read.parquet(full).collect())
        else:
            rows.extend(files.read_csv_table(spark, full, schema).collect())
    return rows


def test_published_copies_sorted_in_part_order(spark, scratch):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1000).cast("double").alias("v"))
    sorted_df = df.repartition(6).orderBy(F.col("v").desc())
    files.publish_dual_format(sorted_df, scratch, "r")
    for fmt in ("parquet", "csv"):
        values = [r.v for r in _part_rows(spark, f"{scratch}/r_{fmt}", df.schema, fmt)]
        assert len(values) == 5000 and values == sorted(values, reverse=True)


def test_overwrite_replaces_contents(spark, scratch):
    df = spark.range(8).toDF("trip_id")
    for sink in (files.sink_parquet_overwrite, files.sink_csv_overwrite):
        path = f"{scratch}/{sink.__name__}"
        sink(df, path)
        sink(df.where("trip_id < 2"), path)
        back = spark.read.parquet(path) if "parquet" in sink.__name__ else files.read_csv_table(spark, path, df.schema)
        assert sorted(r.trip_id for r in back.collect()) == [0, 1]


def test_csv_keeps_awkward_values(spark, scratch):
    # made-up text values that default CSV options would alter
    rows = [(" padded ", dt.datetime(2025, 1, 1, 1, 2, 3, 456789)), ("", None), (None, None),
            ('comma, "quote"\nnewline', dt.datetime(2025, 1, 1)), ("Zürich Café", None)]
    df = spark.createDataFrame(rows, "s string, t timestamp_ntz")
    files.sink_csv_overwrite(df, scratch + "/c")
    back = files.read_csv_table(spark, scratch + "/c", df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_lossless_csv_files_hold_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "LOSSLESS_ROWS_PER_FILE", 30)
    df = spark.range(100).coalesce(1)
    files.sink_csv_overwrite(df, scratch + "/b")
    back = files.read_csv_table(spark, scratch + "/b", df.schema)
    per_file = [r["count"] for r in back.groupBy("_metadata.file_path").count().collect()]
    assert sorted(per_file) == [10, 30, 30, 30]
    assert sorted(r.id for r in back.collect()) == list(range(100))


def test_empty_result_writes_header_only_csv(spark, scratch):
    df = spark.createDataFrame([], "Borough string, trip_count bigint")
    files.sink_csv_overwrite(df, scratch + "/e")
    assert files.read_csv_table(spark, scratch + "/e", df.schema).count() == 0


def _landing(spark, rows):
    data = [
        (trip, f, dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc))
        for trip, f, day in rows
    ]
    df = spark.createDataFrame(data, "trip_id bigint, source_file string, loaded_at timestamp")
    return tables.conform_trips(df)


def test_ingest_replaces_redelivered_files(spark, scratch):
    table = scratch + "/t"
    landing.ingest_landing_files(spark, _landing(spark, [(1, "a", 1), (2, "a", 1), (3, "b", 1)]), table)
    second = _landing(spark, [(30, "b", 2), (4, "c", 2)])
    landing.ingest_landing_files(spark, second, table)
    landing.ingest_landing_files(spark, second, table)
    got = sorted(r.trip_id for r in landing.read_trip_table(spark, table).collect())
    assert got == [1, 2, 4, 30]
    # an older delivery arriving late does not replace a newer one
    landing.ingest_landing_files(spark, _landing(spark, [(3, "b", 1)]), table)
    assert sorted(r.trip_id for r in landing.read_trip_table(spark, table).collect()) == [1, 2, 4, 30]
    # a re-delivery with no rows empties its file
    nothing = _landing(spark, [(0, "b", 3)]).where("false")
    delivered = spark.createDataFrame(
        [("b", dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc))], "source_file string, loaded_at timestamp"
    )
    landing.ingest_landing_files(spark, nothing, table, delivered=delivered)
    assert sorted(r.trip_id for r in landing.read_trip_table(spark, table).collect()) == [1, 2, 4]


def test_a_large_delivery_is_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "TASK_ROWS", 100)
    rows = [(n, "b" if n % 50 == 0 else "a", 1) for n in range(1000)]
    landing.ingest_landing_files(spark, _landing(spark, rows).coalesce(1), scratch + "/t")
    stored = landing.read_trip_table(spark, scratch + "/t")
    assert sorted((r.trip_id, r.source_file) for r in stored.collect()) == [(n, name) for n, name, _ in rows]
    written = spark.read.parquet(scratch + "/t").groupBy("_metadata.file_path").count().collect()
    assert max(r["count"] for r in written) < 300


def test_landed_rows_are_read_once_to_list_and_once_to_write(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "TASK_ROWS", 100)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(n // 2, "ab"[n % 2], 1) for n in range(998)] + [(None, "a", 1), (7, None, 1)]
    landed = _landing(spark, rows).coalesce(1)
    for load in (1, 2):
        landing.ingest_landing_files(spark, landed.mapInArrow(counted, landed.schema), scratch + "/t")
        assert read.value == 2 * load * len(rows)
        stored = landing.read_trip_table(spark, scratch + "/t").collect()
        # A row that names no file belongs to no delivery.
        assert sorted((r.source_file, r.trip_id or -1) for r in stored) == sorted((f, n or -1) for n, f, _ in rows if f)


def test_export_replaces_whole_folders_and_refuses_overlap(spark, small_dir, scratch):
    trips = jobs.trips_table(spark, small_dir)
    zones = jobs.zones_table(spark, small_dir)
    source, dest = scratch + "/src", scratch + "/dest"
    os.makedirs(dest + "/unrelated_parquet")
    open(dest + "/unrelated_parquet/keep.txt", "w").close()
    publish.report_run(trips, zones, source)
    first = {(r.report, r.format): r.row_count for r in publish.export_results(spark, source, dest).collect()}
    publish.report_run(trips.where("trip_distance > 10"), zones, source)
    second = {(r.report, r.format): r.row_count for r in publish.export_results(spark, source, dest).collect()}
    assert second[("q1_long_trips", "csv")] < first[("q1_long_trips", "csv")]
    assert all(second[(r, "parquet")] == second[(r, "csv")] for r, _ in second)
    assert os.path.exists(dest + "/unrelated_parquet/keep.txt")
    with pytest.raises(ValueError):
        publish.export_results(spark, source, source + "/inner")


def _write_file(spark, df, path, mtime):
    """Write ``df`` as one Parquet file at ``path`` with the given modification time."""
    import glob
    import shutil
    import tempfile

    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(tmp + "/d")
    part = glob.glob(tmp + "/d/part-*.parquet")[0]
    shutil.copy(part, path)
    os.utime(path, (mtime, mtime))


def test_ingest_raw_landing_folder_with_file_metadata(spark, scratch):
    landing_dir, table = scratch + "/landing", scratch + "/table"
    os.makedirs(landing_dir)
    ids = lambda *v: spark.createDataFrame([(i,) for i in v], "trip_id bigint")
    _write_file(spark, ids(1, 2), landing_dir + "/a.parquet", 1_700_000_000)
    _write_file(spark, ids(3), landing_dir + "/b.parquet", 1_700_000_000)

    def load():
        rows, delivered = landing.read_landing_folder(spark, landing_dir)
        landing.ingest_landing_files(spark, tables.conform_trips(rows), table, delivered=delivered)
        return sorted(r.trip_id for r in landing.read_trip_table(spark, table).collect())

    assert load() == [1, 2, 3]
    _write_file(spark, ids(30), landing_dir + "/b.parquet", 1_700_000_100)
    _write_file(spark, ids(4), landing_dir + "/c.parquet", 1_700_000_100)
    assert load() == [1, 2, 4, 30]
    assert load() == [1, 2, 4, 30]  # loading the same landing again changes nothing
    _write_file(spark, ids(9).where("false"), landing_dir + "/b.parquet", 1_700_000_200)
    assert load() == [1, 2, 4]  # a re-delivery without rows empties its file


def test_report_all_months_contents(spark, medium_dir, scratch):
    from tripledger.plans import reports

    trips = jobs.trips_table(spark, medium_dir)
    archive = tables.conform_trips(jobs.archive_table(spark, medium_dir))
    zones = jobs.zones_table(spark, medium_dir)
    root = scratch + "/all"
    publish.report_all_months(trips, archive, zones, root).collect()
    current = publish.CURRENT_ALL_MONTHS_SQL.replace(
        "SELECT passenger_count, trip_distance, PULocationID, DOLocationID, tpep_pickup_datetime",
        "SELECT PULocationID, DOLocationID, fare_amount, total_amount, tip_amount, tpep_pickup_datetime",
    )
    for name, sql in (
        ("q2_avg_fare_by_zone", reports.AVG_FARE_BY_ZONE_SQL),
        ("q3_revenue_by_borough", reports.REVENUE_BY_BOROUGH_SQL),
        ("q4_max_tip_per_day", reports.MAX_TIP_PER_DAY_SQL),
    ):
        both = sql.replace("FROM trips", f"FROM ({current}) AS all_current")
        for fmt in ("parquet", "csv"):
            schema = spark.read.parquet(f"{root}/{name}_parquet").schema
            assert_same_rows(files.read_published(spark, root, name, fmt, schema), both, medium_dir)


def test_ingest_landing_with_two_file_generations(spark, scratch):
    landing_dir, table = scratch + "/landing", scratch + "/table"
    os.makedirs(landing_dir)
    # made-up trips with all columns of a monthly file
    current, legacy = (
        tables.conform_trips(spark.createDataFrame(trips, "trip_id bigint, passenger_count bigint"))
        .drop("source_file", "loaded_at")
        for trips in ([(1, 2)], [(7, 3), (8, None)])
    )
    legacy = legacy.withColumn("passenger_count", F.col("passenger_count").cast("double"))
    _write_file(spark, current, landing_dir + "/trips_2025-01_000.parquet", 1_700_000_000)
    _write_file(spark, legacy, landing_dir + "/trips_legacy_2023-01_000.parquet", 1_700_000_000)
    rows, delivered = landing.read_landing_generations(
        spark, landing_dir, ["trips_2*.parquet", "trips_legacy_*.parquet"]
    )
    landing.ingest_landing_files(spark, rows, table, delivered=delivered)
    got = sorted((r.trip_id, r.passenger_count, r.source_file) for r in landing.read_trip_table(spark, table).collect())
    assert got == [
        (1, 2, "trips_2025-01_000.parquet"),
        (7, 3, "trips_legacy_2023-01_000.parquet"),
        (8, None, "trips_legacy_2023-01_000.parquet"),
    ]


def test_csv_refuses_a_value_equal_to_the_null_token(spark, scratch):
    df = spark.createDataFrame([("a",), ("\\N",)], "s string")
    with pytest.raises(Exception) as err:
        files.sink_csv_overwrite(df, scratch + "/n")
    assert "NULL token" in str(err.value)
