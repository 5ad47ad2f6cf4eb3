"""Clean trips, run history, restatements, monthly reports, raw uploads, fares and forecasts."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from tripledger import jobs
from tripledger.plans import clean, compact, fares, forecast, history, monthly
from tripledger.sources import landing
from tripledger.sources.tables import TRIP_SCHEMA
from tripledger.streaming import raw_files

LANDED = datetime(2024, 6, 1)


def trips_of(spark, rows):
    """Made-up trips: (trip_id, start, end) and further columns by name."""
    names = TRIP_SCHEMA.fieldNames()
    made = []
    for trip_id, start, end, *more in rows:
        values = {
            "trip_id": trip_id, "tpep_pickup_datetime": start, "tpep_dropoff_datetime": end, "PULocationID": 1,
            "DOLocationID": 2, "source_file": "a_2024-05.parquet", "loaded_at": LANDED, **(more[0] if more else {}),
        }
        made.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(made, TRIP_SCHEMA)


def at(day, hour, minute):
    return datetime(2024, 5, day, hour, minute)


def test_peak_over_midnight(spark):
    trips = trips_of(spark, [
        (1, at(1, 23, 50), at(2, 0, 10)), (2, at(2, 0, 5), at(2, 0, 20)), (3, at(2, 0, 10), at(2, 0, 30)),
        (4, at(4, 12, 0), at(7, 0, 0)), (5, at(9, 1, 0), at(9, 1, 0)),
    ])
    assert {tuple(r) for r in clean.peak_trips_in_progress(trips).collect()} == {
        (date(2024, 5, 1), 1, at(1, 23, 50)), (date(2024, 5, 2), 2, at(2, 0, 5)), (date(2024, 5, 4), 1, at(4, 12, 0)),
        (date(2024, 5, 5), 1, at(5, 0, 0)), (date(2024, 5, 6), 1, at(6, 0, 0)),
    }


@pytest.mark.parametrize("minutes, saved", [([0, 4, 8, 30], 1), ([0, 4, 8, 12, 30], 2), ([0], 0), ([-3, 2], 1)])
def test_shared_rides(spark, minutes, saved):
    start = at(2, 0, 0)
    rows = [(i, start + (at(2, 1, 0) - start) / 60 * m, at(3, 0, 0)) for i, m in enumerate(minutes)]
    assert [tuple(r) for r in clean.shared_ride_savings(trips_of(spark, rows)).collect()] == [(1, 2, len(minutes), saved)]


def test_a_run_recorded_again_replaces_its_rows(spark, scratch):
    def counts(day, n):
        return spark.createDataFrame([(day, "r", "csv", n)], "run_date date, report string, format string, row_count long")

    for day, n in [(date(2024, 1, 1), 5), (date(2024, 1, 2), 9), (date(2024, 1, 2), 4)]:
        history.record_runs(counts(day, n), f"{scratch}/history")
    rows = history.report_run_history(spark, f"{scratch}/history").orderBy("run_date").collect()
    assert [tuple(r) for r in rows] == [(date(2024, 1, 1), "r", "csv", 5, None, False), (date(2024, 1, 2), "r", "csv", 4, 5, True)]


def raw_file(spark, folder, name, rows, **types):
    """One Parquet file of made-up trips under its own name, as a monthly upload."""
    df = trips_of(spark, rows).drop("source_file", "loaded_at").withColumns({c: F.col(c).cast(t) for c, t in types.items()})
    df.toPandas().astype({"passenger_count": types.get("passenger_count", "Int64").replace("double", "float64")}).to_parquet(
        os.path.join(folder, name), coerce_timestamps="us", index=False
    )


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame([("1", "North", "A", "x"), ("2", "South", "B", "x")], "LocationID string, Borough string, Zone string, service_zone string")


def test_months_are_published_apart(spark, scratch, zones):
    files, out = f"{scratch}/files", f"{scratch}/out"
    os.mkdir(files)
    long = {"passenger_count": 3, "trip_distance": 9.0, "fare_amount": 5.0, "total_amount": 7.0, "tip_amount": 1.0}
    raw_file(spark, files, "t_2024-03.parquet", [(1, at(1, 1, 0), at(1, 2, 0), long)])
    raw_file(spark, files, "t_2024-04.parquet", [(2, at(1, 1, 0), at(1, 2, 0), long)], passenger_count="double")
    first = {tuple(r) for r in monthly.report_monthly_files(spark, files, zones, out).collect()}
    assert len(first) == 8 and ("2024-03", "q1_long_trips", 1, 60.0) in first
    kept = sorted(os.listdir(f"{out}/q1_long_trips_csv/file_month=2024-04"))

    # March comes again without a long trip: its output is emptied, April stays as it is.
    raw_file(spark, files, "t_2024-03.parquet", [(1, at(1, 1, 0), at(1, 2, 0), {"fare_amount": 8.0})])
    again = {tuple(r) for r in monthly.report_monthly_files(spark, files, zones, out, months=["2024-03"]).collect()}
    assert {r for r in again if r[1] == "q1_long_trips"} == {("2024-03", "q1_long_trips", 0, None)}
    assert sorted(os.listdir(f"{out}/q1_long_trips_csv/file_month=2024-04")) == kept
    assert spark.read.parquet(f"{out}/q1_long_trips_parquet").count() == 1


def test_a_missing_report_column_is_named(spark, scratch):
    trips_of(spark, [(1, at(1, 1, 0), at(1, 2, 0))]).drop("fare_amount", "source_file", "loaded_at").write.parquet(f"{scratch}/files")
    with pytest.raises(ValueError, match="fare_amount.*part-"):
        monthly.read_monthly_files(spark, f"{scratch}/files")


def test_uploads_replace_files_of_their_name(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/table"

    def upload(n, name, rows, **types):
        os.makedirs(f"{landing}/{n}")
        raw_file(spark, f"{landing}/{n}", name, rows, **types)
        os.utime(f"{landing}/{n}/{name}", (1_700_000_000 + n, 1_700_000_000 + n))

    def run():
        raw_files.stream_raw_files(spark, landing, table, f"{scratch}/checkpoint", files_per_batch=2)
        return sorted((r.source_file, r.trip_id, r.passenger_count) for r in raw_files.read_uploaded_trips(spark, table).collect())

    times = at(1, 1, 0), at(1, 2, 0)
    upload(1, "a.parquet", [(1, *times, {"passenger_count": 1}), (2, *times, {"passenger_count": 2})])
    upload(2, "b.parquet", [(3, *times, {"passenger_count": 1})], passenger_count="double")
    upload(3, "a.parquet", [(1, *times, {"passenger_count": 5}), (1, *times, {"passenger_count": 5})])
    expected = [("a.parquet", 1, 5), ("a.parquet", 1, 5), ("b.parquet", 3, 1)]
    assert run() == expected
    assert run() == expected
    upload(4, "b.parquet", [])
    upload(5, "c.parquet", [(4, *times, {"passenger_count": 1})])
    assert run() == [*expected[:2], ("c.parquet", 4, 1)]


@pytest.mark.parametrize("order", ["parts first", "whole first", "table without parts"])
def test_a_delivery_loaded_in_parts_and_whole_is_kept_once(spark, scratch, order):
    table, times = f"{scratch}/table", (at(1, 1, 0), at(1, 2, 0))
    landed = trips_of(spark, [(n, *times) for n in (1, 2, 2, 3)])
    parts = [landed.where(f"trip_id % 2 = {n}").withColumn(landing.PART_COLUMN, F.lit(f"part {n}")) for n in (0, 1)]
    loads = [*parts, landed] if order == "parts first" else [landed, *parts]
    for n, load in enumerate(loads):
        if n == 0 and order == "table without parts":
            load.write.partitionBy("source_file").parquet(table)
        else:
            landing.ingest_landing_files(spark, load, table)
    assert sorted(r.trip_id for r in landing.read_trip_table(spark, table).collect()) == [1, 2, 2, 3]


def test_fares_follow_the_model_alone(spark, medium_dir):
    expected = jobs.estimate_fares(spark, medium_dir)
    trips = jobs.trips_table(spark, medium_dir).where("fare_amount IS NOT NULL")
    start = F.lit("2025-07-01").cast("timestamp_ntz")
    median = trips.where(F.col("tpep_pickup_datetime") < start).agg(F.median("fare_amount")).first()[0]
    errors = expected.agg(
        F.avg(F.abs(F.col("fare_amount") - F.col("expected_fare"))), F.avg(F.abs(F.col("fare_amount") - median)), F.count("*")
    ).first()
    assert errors[0] < errors[1] / 2
    assert errors[2] == trips.where(F.col("tpep_pickup_datetime") >= start).count()
    odd = trips_of(spark, [(1, None, None), (2, at(1, 1, 0), at(1, 0, 0), {"trip_distance": float("nan"), "RatecodeID": -5})])
    model = fares.learn_fares(trips)
    assert all(0 < r.expected_fare < 500 for r in fares.estimate_fares(odd, model).collect())
    assert [r.expected_fare for r in fares.estimate_fares(odd, model.limit(0)).collect()] == [0.0, 0.0]


def test_forecast_is_near_the_real_month(spark, medium_dir):
    found = forecast.forecast_pickups(clean.clean_trips(jobs.trips_table(spark, medium_dir)), date(2025, 12, 1))
    real = clean.clean_trips(jobs.trips_table(spark, medium_dir)).where("date_trunc('month', tpep_pickup_datetime) = '2025-12-01'")
    per_day = {r[0]: r[1] for r in real.groupBy(F.to_date("tpep_pickup_datetime")).count().collect()}
    sums = found.groupBy(F.to_date("hour_start").alias("day")).agg(F.sum("expected_pickups"), F.count("*")).collect()
    assert len(sums) == 31 and len({r[2] for r in sums}) == 1
    for day, expected, _ in sums:
        n = per_day.get(day, 0)
        assert abs(expected - n) <= n / 5 + 5 * (n + 4) ** 0.5


def test_large_months_are_stored_in_several_even_files(spark, medium_dir, scratch):
    trips = jobs.trips_table(spark, medium_dir)
    compact.compact_trips(trips, f"{scratch}/table", row_bytes=100, file_bytes=100_000)
    stored = compact.read_compact_trips(spark, f"{scratch}/table")
    assert stored.drop("pickup_month").exceptAll(trips).isEmpty() and stored.count() == trips.count()
    for month in compact.stored_months(stored).collect():
        assert month.stored_files == max(1, month.row_count // 1000)
    sizes = stored.groupBy("pickup_month", F.input_file_name()).count().groupBy("pickup_month").agg(F.min("count"), F.max("count"))
    assert all(largest <= 1.5 * least for _, least, largest in sizes.collect())
