"""Trip summaries beyond the four standard reports.

Grouped summaries aggregate with partial (map-side) aggregation; those that
group by lookup names reduce the trips to one row per zone id (or id pair)
first and join only that to the lookup.  Row-level lookups use the
size-checked broadcast join.  Each SQL constant states the same result in
plain SQL over ``trips``, ``trips_archive`` and ``zones``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.money import exact_mean, exact_sum, money_partials, money_total
from tripledger.functions.time import (
    calendar_date,
    duration_minutes,
    elapsed_seconds,
    hour_start,
    month_start,
)
from tripledger.operators.filters import long_trip_condition
from tripledger.operators.lookup import aggregate_by_zone, attach_zone, zone_key
from tripledger.operators.ranking import top_n_per_group
from tripledger.plans.reports import DURATION_SQL, ELAPSED_SQL, ZONES_KEYED_SQL, money_sql


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between each pick-up borough and each drop-off borough.

    A trip counts once per combination of a matching pick-up lookup row and a
    matching drop-off lookup row.  Trips are first reduced to one row per
    (pick-up id, drop-off id) pair; only those pairs meet the lookup.
    """
    pairs = trips.groupBy(
        F.col("PULocationID").cast("bigint").alias("_pu"),
        F.col("DOLocationID").cast("bigint").alias("_do"),
    ).agg(
        *[e.alias(n) for n, e in money_partials("total_amount", "revenue").items()],
        F.count(F.lit(1)).alias("trips"),
    )
    pickup = zone_key(zones, ["Borough"]).select(
        F.col("location_id").alias("_pu"), F.col("Borough").alias("pickup_borough")
    )
    dropoff = zone_key(zones, ["Borough"]).select(
        F.col("location_id").alias("_do"), F.col("Borough").alias("dropoff_borough")
    )
    return (
        pairs.join(pickup, "_pu")
        .join(dropoff, "_do")
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.sum("trips").alias("trip_count"),
            money_total("revenue").alias("total_revenue"),
        )
    )


BOROUGH_FLOWS_SQL = f"""
WITH {ZONES_KEYED_SQL}
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough,
       count(*) AS trip_count, {money_sql('total_amount')} AS total_revenue
FROM trips t
JOIN zones_keyed p ON t.PULocationID = p.location_id
JOIN zones_keyed d ON t.DOLocationID = d.location_id
GROUP BY 1, 2
"""


def zone_pair_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per (pick-up id, drop-off id) pair; no lookup involved."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_mean(exact_sum("fare_amount"), F.count("fare_amount")).alias("average_fare"),
    )


ZONE_PAIR_TRIP_COUNTS_SQL = f"""
SELECT PULocationID, DOLocationID, count(*) AS trip_count,
       {money_sql('total_amount')} AS total_revenue,
       {money_sql('fare_amount')} / nullif(count(fare_amount), 0) AS average_fare
FROM trips GROUP BY 1, 2
"""


def daily_revenue_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pick-up date and drop-off borough."""
    result = aggregate_by_zone(
        trips,
        zones,
        "dropoff",
        partials={**money_partials("total_amount", "revenue"), "trips": F.count(F.lit(1))},
        group_by=["Borough"],
        finals=lambda: {
            "trip_count": F.sum("trips"),
            "total_revenue": money_total("revenue"),
        },
        extra_keys=[calendar_date().alias("date")],
    )
    return result.select("date", "Borough", "trip_count", "total_revenue")


DAILY_REVENUE_BY_BOROUGH_SQL = f"""
WITH {ZONES_KEYED_SQL}
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, Borough, count(*) AS trip_count,
       {money_sql('total_amount')} AS total_revenue
FROM trips JOIN zones_keyed ON DOLocationID = location_id
GROUP BY 1, 2
"""


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Per pick-up date: trips, passengers, revenue and largest tip."""
    return trips.groupBy(calendar_date().alias("date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        exact_sum("total_amount").alias("total_revenue"),
        F.max("tip_amount").alias("max_tip"),
    )


DAILY_TRIP_SUMMARY_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS trip_count,
       CAST(sum(passenger_count) AS BIGINT) AS passengers,
       {money_sql('total_amount')} AS total_revenue, max(tip_amount) AS max_tip
FROM trips GROUP BY 1
"""

_MONTHLY_COLUMNS = ["tpep_pickup_datetime", "total_amount", "fare_amount"]


def monthly_trip_summary(trips: DataFrame, archive: DataFrame) -> DataFrame:
    """Per pick-up month over both file generations: trips, revenue and mean fare.

    Only the three columns used are read from either generation.
    """
    both = trips.select(*_MONTHLY_COLUMNS).unionByName(
        archive.select(
            F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
            F.col("total_amount").cast("double").alias("total_amount"),
            F.col("fare_amount").cast("double").alias("fare_amount"),
        )
    )
    return both.groupBy(month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_mean(exact_sum("fare_amount"), F.count("fare_amount")).alias("average_fare"),
    )


MONTHLY_TRIP_SUMMARY_SQL = f"""
WITH both_generations AS (
  SELECT tpep_pickup_datetime, total_amount, fare_amount FROM trips
  UNION ALL
  SELECT tpep_pickup_datetime, total_amount, fare_amount FROM trips_archive
)
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, count(*) AS trip_count,
       {money_sql('total_amount')} AS total_revenue,
       {money_sql('fare_amount')} / nullif(count(fare_amount), 0) AS average_fare
FROM both_generations GROUP BY 1
"""


def _duration_by_zone(trips: DataFrame, zones: DataFrame, count_name: str) -> DataFrame:
    seconds = elapsed_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    result = aggregate_by_zone(
        trips,
        zones,
        "pickup",
        partials={
            "trips": F.count(F.lit(1)),
            "seconds": F.sum(seconds),
            "timed": F.count(seconds),
        },
        group_by=["Zone", "Borough"],
        finals=lambda: {
            count_name: F.sum("trips"),
            "average_duration_minutes": F.when(
                F.sum("timed") > 0, F.sum("seconds") / F.lit(60.0) / F.sum("timed")
            ),
        },
    )
    return result.select("Zone", "Borough", count_name, "average_duration_minutes")


def avg_duration_by_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip count and mean duration per pick-up (Zone, Borough); negative durations count."""
    return _duration_by_zone(trips, zones, "trip_count")


def long_trips_by_pickup_zone(
    trips: DataFrame, zones: DataFrame, min_passengers=2, min_distance=5
) -> DataFrame:
    """Count and mean duration of long multi-passenger trips per pick-up (Zone, Borough)."""
    long_trips = trips.where(long_trip_condition(min_passengers, min_distance))
    return _duration_by_zone(long_trips, zones, "long_trip_count")


def _duration_by_zone_sql(where: str, count_name: str) -> str:
    return f"""
WITH {ZONES_KEYED_SQL}
SELECT Zone, Borough, count(*) AS {count_name},
       CAST(sum({ELAPSED_SQL}) AS DOUBLE) / 60.0 / nullif(count({ELAPSED_SQL}), 0) AS average_duration_minutes
FROM trips JOIN zones_keyed ON PULocationID = location_id
{where}
GROUP BY Zone, Borough
"""


AVG_DURATION_BY_PICKUP_ZONE_SQL = _duration_by_zone_sql("", "trip_count")
LONG_TRIPS_BY_PICKUP_ZONE_SQL = _duration_by_zone_sql(
    "WHERE passenger_count > 2 AND trip_distance > 5", "long_trip_count"
)


def largest_tip_trip_per_day(trips: DataFrame) -> DataFrame:
    """The trip with the largest tip on each pick-up date (smallest trip_id among ties).

    Two hash aggregates, no sort and no join back to the trips: first the
    smallest trip_id per (date, tip) -- a table bounded by days times
    distinct tip amounts, whatever the data size -- then, per date, the row
    with the largest tip, which is unique at that level.
    """
    per_tip = (
        trips.where(F.col("tpep_pickup_datetime").isNotNull() & F.col("tip_amount").isNotNull())
        .groupBy(calendar_date().alias("date"), "tip_amount")
        .agg(F.min("trip_id").alias("trip_id"))
    )
    return per_tip.groupBy("date").agg(
        F.max_by("trip_id", "tip_amount").alias("trip_id"),
        F.max("tip_amount").alias("tip_amount"),
    )


LARGEST_TIP_TRIP_PER_DAY_SQL = """
WITH tipped AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date, trip_id, tip_amount
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND tip_amount IS NOT NULL
),
best AS (SELECT date, max(tip_amount) AS tip_amount FROM tipped GROUP BY date)
SELECT b.date, min(t.trip_id) AS trip_id, b.tip_amount
FROM best b JOIN tipped t ON t.date = b.date AND t.tip_amount = b.tip_amount
GROUP BY b.date, b.tip_amount
"""


def top_pickup_zones_per_day(trips: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest pick-up zone ids per date, ranked 1..n (ties by smaller id)."""
    counts = (
        trips.where(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(calendar_date().alias("date"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    ranked = top_n_per_group(
        counts, ["date"], [F.col("trip_count").desc(), F.col("PULocationID").asc()], n
    )
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "PULocationID", "trip_count")


TOP_PICKUP_ZONES_PER_DAY_SQL = """
WITH counts AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date, PULocationID, count(*) AS trip_count
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY trip_count DESC, PULocationID) AS INT) AS rank
  FROM counts
)
SELECT date, rank, PULocationID, trip_count FROM ranked WHERE rank <= 5
"""


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Trip counts and revenue per pick-up hour (wall clock) and pick-up zone id."""
    return (
        trips.where(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(hour_start().alias("hour_start"), "PULocationID")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            exact_sum("total_amount").alias("total_revenue"),
        )
    )


HOURLY_PICKUPS_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, PULocationID,
       count(*) AS trip_count, {money_sql('total_amount')} AS total_revenue
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def trip_durations(trips: DataFrame) -> DataFrame:
    """``trip_id`` and ``duration_minutes`` for every trip row."""
    return trips.select("trip_id", duration_minutes().alias("duration_minutes"))


TRIP_DURATIONS_SQL = f"SELECT trip_id, {DURATION_SQL} AS duration_minutes FROM trips"


def trips_with_zone(trips: DataFrame, zones: DataFrame, role: str = "pickup") -> DataFrame:
    """Each trip joined to every lookup row matching its zone id in ``role``."""
    key = "PULocationID" if role == "pickup" else "DOLocationID"
    joined = attach_zone(trips.select("trip_id", key), zones, role, ["Zone", "Borough"])
    return joined.select("trip_id", key, "Zone", "Borough")


def _trips_with_zone_sql(key: str) -> str:
    return f"""
WITH {ZONES_KEYED_SQL}
SELECT trip_id, {key}, Zone, Borough FROM trips JOIN zones_keyed ON {key} = location_id
"""


TRIPS_WITH_PICKUP_ZONE_SQL = _trips_with_zone_sql("PULocationID")
TRIPS_WITH_DROPOFF_ZONE_SQL = _trips_with_zone_sql("DOLocationID")
