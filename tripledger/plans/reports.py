"""The four standard trip reports.

* ``long_trips``: trips with more than two passengers and over five miles,
  with their duration, longest first.
* ``avg_fare_by_zone``: mean fare per zone and borough of the pick-up (or
  drop-off) zone, highest first.
* ``revenue_by_borough``: total charged and trip count per drop-off (or
  pick-up) borough, highest revenue first.
* ``max_tip_per_day``: largest tip per pick-up calendar day, earliest first.

Each takes DataFrames and returns a DataFrame; nothing is collected.  The
SQL constants state the same results in plain SQL over tables named
``trips`` and ``zones``; the test suite runs them in DuckDB as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.money import exact_mean, money_partials, money_total
from tripledger.functions.time import calendar_date, duration_minutes
from tripledger.operators.filters import long_trip_condition
from tripledger.operators.lookup import aggregate_by_zone

# Shared SQL pieces: the lookup with its parsed numeric id, and trip duration.
ZONES_KEYED_SQL = r"""
zones_keyed AS (
  SELECT *, TRY_CAST(regexp_extract(LocationID, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS location_id
  FROM zones
)"""
ELAPSED_SQL = "CAST(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime)) AS BIGINT)"
DURATION_SQL = f"{ELAPSED_SQL} / 60.0"


def money_sql(column: str) -> str:
    """Exact sum of a money column (amounts in cents) as a double."""
    return f"CAST(sum(CAST({column} AS DECIMAL(18, 2))) AS DOUBLE)"


def long_trips(
    trips: DataFrame, min_passengers=2, min_distance=5, tie_break: tuple[str, ...] | None = None
) -> DataFrame:
    """Long multi-passenger trips, every column plus ``duration_minutes``, longest first (NULLs last).

    Trips of equal duration are ordered by the ``tie_break`` columns, by default
    ``trip_id`` where there is one.  That also spreads trips without a duration
    over the sort's tasks.
    """
    if tie_break is None:
        tie_break = ("trip_id",) if "trip_id" in trips.columns else ()
    return (
        trips.where(long_trip_condition(min_passengers, min_distance))
        .withColumn("duration_minutes", duration_minutes())
        .orderBy(F.col("duration_minutes").desc_nulls_last(), *tie_break)
    )


LONG_TRIPS_SQL = f"""
SELECT *, {DURATION_SQL} AS duration_minutes
FROM trips WHERE passenger_count > 2 AND trip_distance > 5
"""


def avg_fare_by_zone(trips: DataFrame, zones: DataFrame, role: str = "pickup") -> DataFrame:
    """Mean ``fare_amount`` per (Zone, Borough) of the matched lookup rows, highest first.

    Groups are lookup names, so two ids with the same names merge; refunds
    count with their sign; NULL fares are skipped.
    """
    result = aggregate_by_zone(
        trips,
        zones,
        role,
        partials={**money_partials("fare_amount", "fare"), "fare_count": F.count("fare_amount")},
        group_by=["Zone", "Borough"],
        finals=lambda: {
            "average_fare": exact_mean(money_total("fare"), F.sum("fare_count")),
        },
    )
    return result.select("Zone", "Borough", "average_fare").orderBy(
        F.col("average_fare").desc_nulls_last(), "Zone", "Borough"
    )


def _avg_fare_sql(key: str) -> str:
    return f"""
WITH {ZONES_KEYED_SQL}
SELECT Zone, Borough,
       {money_sql('fare_amount')} / nullif(count(fare_amount), 0) AS average_fare
FROM trips JOIN zones_keyed ON {key} = location_id
GROUP BY Zone, Borough
"""


AVG_FARE_BY_ZONE_SQL = _avg_fare_sql("PULocationID")
AVG_FARE_BY_DROPOFF_ZONE_SQL = _avg_fare_sql("DOLocationID")


def revenue_by_borough(trips: DataFrame, zones: DataFrame, role: str = "dropoff") -> DataFrame:
    """Sum of ``total_amount`` and count of matched (trip, lookup row) pairs per Borough,
    highest revenue first (NULLs last)."""
    result = aggregate_by_zone(
        trips,
        zones,
        role,
        partials={**money_partials("total_amount", "revenue"), "trips": F.count(F.lit(1))},
        group_by=["Borough"],
        finals=lambda: {
            "total_revenue": money_total("revenue"),
            "trip_count": F.sum("trips"),
        },
    )
    return result.select("Borough", "total_revenue", "trip_count").orderBy(
        F.col("total_revenue").desc_nulls_last(), "Borough"
    )


def _revenue_sql(key: str) -> str:
    return f"""
WITH {ZONES_KEYED_SQL}
SELECT Borough, {money_sql('total_amount')} AS total_revenue, count(*) AS trip_count
FROM trips JOIN zones_keyed ON {key} = location_id
GROUP BY Borough
"""


REVENUE_BY_BOROUGH_SQL = _revenue_sql("DOLocationID")
REVENUE_BY_PICKUP_BOROUGH_SQL = _revenue_sql("PULocationID")


def max_tip_per_day(trips: DataFrame) -> DataFrame:
    """Largest ``tip_amount`` per pick-up calendar date, earliest first, the NULL date first."""
    return (
        trips.groupBy(calendar_date().alias("date"))
        .agg(F.max("tip_amount").alias("max_tip"))
        .orderBy(F.col("date").asc_nulls_first())
    )


MAX_TIP_PER_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, max(tip_amount) AS max_tip
FROM trips GROUP BY 1
"""

# The reports as published, with their output names.
REPORTS = {
    "q1_long_trips": lambda trips, zones: long_trips(trips),
    "q2_avg_fare_by_zone": lambda trips, zones: avg_fare_by_zone(trips, zones),
    "q3_revenue_by_borough": lambda trips, zones: revenue_by_borough(trips, zones),
    "q4_max_tip_per_day": lambda trips, zones: max_tip_per_day(trips),
}
