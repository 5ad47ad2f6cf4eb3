"""Audits and loaders against their SQL statements, plus schema checks."""

import pytest
from pyspark.sql import functions as F
from tripledger import jobs
from tripledger.sources import landing, tables


def test_schema_check_statuses(spark, medium_dir):
    rows = {(r.table_name, r.column_name): r for r in jobs.check_trip_schema(spark, medium_dir).collect()}
    trips = [r for k, r in rows.items() if k[0] == "trips"]
    assert len(trips) == 23 and all(r.status == "same" for r in trips)
    assert rows[("trips_archive", "airport_fee")].status == "rename"
    assert rows[("trips_archive", "cbd_congestion_fee")].status == "missing"
    assert rows[("trips_archive", "passenger_count")].status == "convert"
    assert rows[("trips_archive", "passenger_count")].stored_type == "DOUBLE"
    assert rows[("trips_archive", "VendorID")].requested_type == "INT"
    assert rows[("trips_archive", "trip_id")].status == "same"


def test_lossy_conversion_names_file_and_column(spark, scratch):
    df = spark.createDataFrame(
        [(1, 2.5, "trips_legacy_2023-01_000.parquet")],
        "trip_id bigint, passenger_count double, source_file string",
    )
    with pytest.raises(Exception) as err:
        tables.conform_trips(df).collect()
    assert "passenger_count" in str(err.value) and "trips_legacy_2023-01_000.parquet" in str(err.value)


def _land(spark, folder, name, drop=(), **types):
    """One landed file of two made-up trips, some columns dropped or stored with another type."""
    columns = [(n, types.get(n, t)) for n, t in tables.TRIP_COLUMNS if n not in drop]
    rows = spark.range(2).select(*[
        (F.col("id") if n in ("trip_id", "passenger_count", "fare_amount") else F.lit(None)).cast(t).alias(n)
        for n, t in columns
    ])
    rows.coalesce(1).write.parquet(f"{folder}/{name}")


def test_folder_of_files_with_different_types(spark, scratch):
    _land(spark, scratch, "month=a b")
    _land(spark, scratch, "month=[c]", passenger_count="double")
    _land(spark, scratch, "month=d", drop=["cbd_congestion_fee"])
    loaded = tables.load_trip_files(spark, [scratch])
    assert loaded.schema == tables.TRIP_SCHEMA
    assert sorted(r.passenger_count for r in loaded.collect()) == [0, 0, 0, 1, 1, 1]
    landed, delivered = landing.read_landing_generations(spark, scratch, ["*.parquet"])
    assert landed.count() == 6 and delivered.count() == 3


def test_file_without_a_report_column_is_refused(spark, scratch):
    _land(spark, scratch, "month=a")
    _land(spark, scratch, "month=b", drop=["fare_amount"])
    with pytest.raises(ValueError, match="fare_amount.*month=b"):
        tables.load_trip_files(spark, [scratch])
    with pytest.raises(ValueError, match="fare_amount.*month=b"):
        landing.read_landing_generations(spark, scratch, ["*.parquet"])


def test_whole_numbers_convert(spark):
    df = spark.createDataFrame([(1, 3.0, None, "f")], "trip_id bigint, PASSENGER_COUNT double, RatecodeID double, source_file string")
    row = tables.conform_trips(df).first()
    assert row.passenger_count == 3 and row.RatecodeID is None and row.cbd_congestion_fee is None


def test_zone_key_parsing(spark):
    from tripledger.functions.keys import zone_id

    # made-up lookup ids covering padded, zero-led, signed and malformed text
    ids = [" 6", "008", "12.0", "x", "N/A", "", "-3", "+4", "99999999999999999999", None]
    df = spark.createDataFrame([(i,) for i in ids], "LocationID string")
    got = [r.k for r in df.select(zone_id("LocationID").alias("k")).collect()]
    assert got == [6, 8, None, None, None, None, -3, 4, None, None]
