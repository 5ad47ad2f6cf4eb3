"""The single operations the reports are built from, each as a job on the trip tables.

Each function isolates one operation (a threshold filter, a derived column,
one lookup join, one aggregate, one sort, one time function, one sink) so
that it can be run, inspected with ``explain`` and checked on its own.  The
SQL constants state each result over ``trips`` and ``zones``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.keys import zone_id
from tripledger.functions.money import exact_mean, exact_sum
from tripledger.functions.time import (
    calendar_date,
    duration_minutes,
    elapsed_seconds,
    epoch_seconds,
)
from tripledger.operators.filters import filter_conjunction, filter_greater_than, greater_than
from tripledger.operators.lookup import attach_zone
from tripledger.plans.reports import DURATION_SQL, ZONES_KEYED_SQL, money_sql
from tripledger.sources.files import read_csv_table, sink_csv_overwrite, sink_parquet_overwrite
from tripledger.sources.tables import TRIP_SCHEMA, scan_parquet

_EPOCH_SQL = "CAST(floor(epoch({c})) AS BIGINT)"


def passengers_above(trips: DataFrame, bound: int = 2) -> DataFrame:
    """Trips with more than ``bound`` passengers (NULL fails): trip_id, passenger_count."""
    return filter_greater_than(trips, "passenger_count", bound).select("trip_id", "passenger_count")


PASSENGERS_ABOVE_SQL = "SELECT trip_id, passenger_count FROM trips WHERE passenger_count > 2"


def long_multi_passenger(trips: DataFrame) -> DataFrame:
    """Trips passing both thresholds: trip_id, passenger_count, trip_distance."""
    kept = filter_conjunction(trips, greater_than("passenger_count", 2), greater_than("trip_distance", 5))
    return kept.select("trip_id", "passenger_count", "trip_distance")


LONG_MULTI_PASSENGER_SQL = """
SELECT trip_id, passenger_count, trip_distance FROM trips WHERE passenger_count > 2 AND trip_distance > 5
"""


def with_duration_column(trips: DataFrame) -> DataFrame:
    """Every trip column plus ``duration_minutes``, added with ``withColumn``."""
    return trips.withColumn("duration_minutes", duration_minutes())


WITH_DURATION_COLUMN_SQL = f"SELECT *, {DURATION_SQL} AS duration_minutes FROM trips"


def zone_key_matches(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Which lookup text id each pick-up zone id matched: trip_id, PULocationID, LocationID."""
    keyed = zones.select("LocationID", zone_id("LocationID").alias("_key")).where(F.col("_key").isNotNull())
    joined = trips.select("trip_id", "PULocationID").join(
        keyed, F.col("PULocationID").cast("bigint") == F.col("_key")
    )
    return joined.select("trip_id", "PULocationID", "LocationID")


ZONE_KEY_MATCHES_SQL = f"""
WITH {ZONES_KEYED_SQL}
SELECT trip_id, PULocationID, LocationID FROM trips JOIN zones_keyed ON PULocationID = location_id
"""


def avg_fare_per_zone_pair(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean fare per (Zone, Borough) over the row-level pick-up join (unsorted)."""
    joined = attach_zone(trips.select("PULocationID", "fare_amount"), zones, "pickup")
    return joined.groupBy("Zone", "Borough").agg(
        exact_mean(exact_sum("fare_amount"), F.count("fare_amount")).alias("average_fare")
    )


AVG_FARE_PER_ZONE_PAIR_SQL = f"""
WITH {ZONES_KEYED_SQL}
SELECT Zone, Borough, {money_sql('fare_amount')} / nullif(count(fare_amount), 0) AS average_fare
FROM trips JOIN zones_keyed ON PULocationID = location_id GROUP BY 1, 2
"""


def revenue_per_dropoff_id(trips: DataFrame) -> DataFrame:
    """Sum of total_amount per drop-off zone id."""
    return trips.groupBy("DOLocationID").agg(exact_sum("total_amount").alias("total_revenue"))


REVENUE_PER_DROPOFF_ID_SQL = f"""
SELECT DOLocationID, {money_sql('total_amount')} AS total_revenue FROM trips GROUP BY 1
"""


def trips_per_dropoff_id(trips: DataFrame) -> DataFrame:
    """Rows per drop-off zone id, including rows with NULL amounts."""
    return trips.groupBy("DOLocationID").agg(F.count(F.lit(1)).alias("trip_count"))


TRIPS_PER_DROPOFF_ID_SQL = "SELECT DOLocationID, count(*) AS trip_count FROM trips GROUP BY 1"


def dropoff_id_summary(trips: DataFrame) -> DataFrame:
    """Several named aggregates in one pass per drop-off zone id."""
    return trips.groupBy("DOLocationID").agg(
        exact_sum("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("trip_count"),
        F.max("tip_amount").alias("max_tip"),
    )


DROPOFF_ID_SUMMARY_SQL = f"""
SELECT DOLocationID, {money_sql('total_amount')} AS total_revenue, count(*) AS trip_count,
       max(tip_amount) AS max_tip
FROM trips GROUP BY 1
"""


def max_tip_per_pickup_hour_of_day(trips: DataFrame) -> DataFrame:
    """Largest tip per computed key: the hour of day of the pick-up (NULL for NULL pick-ups)."""
    return trips.groupBy(F.hour("tpep_pickup_datetime").alias("pickup_hour")).agg(
        F.max("tip_amount").alias("max_tip")
    )


MAX_TIP_PER_PICKUP_HOUR_OF_DAY_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS pickup_hour, max(tip_amount) AS max_tip FROM trips GROUP BY 1
"""


def trips_by_distance_descending(trips: DataFrame) -> DataFrame:
    """All trips sorted by distance, longest first, NULLs last (trip_id breaks ties)."""
    return trips.select("trip_id", "trip_distance").orderBy(
        F.col("trip_distance").desc_nulls_last(), "trip_id"
    )


def trips_by_pickup_ascending(trips: DataFrame) -> DataFrame:
    """All trips sorted by pick-up time, earliest first, NULLs first (trip_id breaks ties)."""
    return trips.select("trip_id", "tpep_pickup_datetime").orderBy(
        F.col("tpep_pickup_datetime").asc_nulls_first(), "trip_id"
    )


TRIPS_BY_DISTANCE_DESCENDING_SQL = "SELECT trip_id, trip_distance FROM trips"
TRIPS_BY_PICKUP_ASCENDING_SQL = "SELECT trip_id, tpep_pickup_datetime FROM trips"


def trip_times(trips: DataFrame) -> DataFrame:
    """Per trip: epoch seconds of both ends, elapsed seconds, and the pick-up date."""
    return trips.select(
        "trip_id",
        epoch_seconds("tpep_pickup_datetime").alias("pickup_epoch"),
        epoch_seconds("tpep_dropoff_datetime").alias("dropoff_epoch"),
        elapsed_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("elapsed_seconds"),
        calendar_date().alias("pickup_date"),
    )


TRIP_TIMES_SQL = f"""
SELECT trip_id,
       {_EPOCH_SQL.format(c='tpep_pickup_datetime')} AS pickup_epoch,
       {_EPOCH_SQL.format(c='tpep_dropoff_datetime')} AS dropoff_epoch,
       {_EPOCH_SQL.format(c='tpep_dropoff_datetime')} - {_EPOCH_SQL.format(c='tpep_pickup_datetime')} AS elapsed_seconds,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date
FROM trips
"""


def overwrite_then_read(spark: SparkSession, trips: DataFrame, path: str, fmt: str) -> DataFrame:
    """Write all trips to ``path``, then the long multi-passenger ones over them, and
    read the folder back: only the second write's rows remain."""
    sink = sink_parquet_overwrite if fmt == "parquet" else sink_csv_overwrite
    sink(trips, path)
    sink(filter_conjunction(trips, greater_than("passenger_count", 2), greater_than("trip_distance", 5)), path)
    if fmt == "parquet":
        return scan_parquet(spark, path)
    return read_csv_table(spark, path, TRIP_SCHEMA)


OVERWRITE_THEN_READ_SQL = "SELECT * FROM trips WHERE passenger_count > 2 AND trip_distance > 5"
