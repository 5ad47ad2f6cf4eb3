"""Approximate per-group statistics with bounded error.

``percentile_approx`` and ``approx_count_distinct`` are mergeable sketches:
each task builds one sketch per group and only the sketches are shuffled, so
a zone holding a large share of all trips costs one sketch, not one task's
worth of rows.  The lookup is attached row by row through the size-checked
broadcast join, because a trip matching two lookup rows of one group must
count twice in that group's distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.time import calendar_date, duration_minutes
from tripledger.operators.lookup import attach_zone

# Sketch accuracy for percentiles: rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_median_fare_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact trip count and approximate median fare per pick-up (Zone, Borough)."""
    joined = attach_zone(trips.select("PULocationID", "fare_amount"), zones, "pickup")
    return joined.groupBy("Zone", "Borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("fare_amount", 0.5, PERCENTILE_ACCURACY).alias("median_fare"),
    )


def approx_duration_quantiles_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count of known durations and their approximate 50th, 90th and 99th percentiles
    per pick-up Borough."""
    timed = trips.select("PULocationID", duration_minutes().alias("duration"))
    joined = attach_zone(timed, zones, "pickup", ["Borough"])
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        joined.groupBy("Borough")
        .agg(F.count("duration").alias("duration_count"), q.alias("q"))
        .select(
            "Borough",
            "duration_count",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_trips_per_day(trips: DataFrame) -> DataFrame:
    """Exact row count and approximate distinct trip count per pick-up date."""
    return trips.groupBy(calendar_date().alias("date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("trip_id", DISTINCT_RSD).alias("distinct_trips"),
    )
