"""Expected pick-ups per zone and hour of a coming month, from the months before.

A day's number of trips is that of the latest weeks, raised or lowered as the
same month stood to the same weeks a year before.  Zones and hours of the day
keep the shares they had over the past year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = 91
YEAR_DAYS = 364


def forecast_pickups(trips: DataFrame, month: date) -> DataFrame:
    """(hour_start, PULocationID, expected_pickups) for every hour of ``month`` and zone seen before it.

    ``trips`` are clean trips, each once; those from ``month`` on are ignored.
    Without a past year to compare with, the latest weeks alone count.
    """
    first, last = F.lit(month).cast("date"), date(month.year + month.month // 12, month.month % 12 + 1, 1)
    days = (last - month).days
    day = F.to_date("tpep_pickup_datetime")
    # At most one row per zone and hour of the past; written, as all that follows reads it.
    known = trips.where(day < first).groupBy(
        "PULocationID", day.alias("day"), F.hour("tpep_pickup_datetime").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips")).checkpoint()

    def daily(back: int, length: int) -> Column:
        """Trips a day over ``length`` days, from ``back`` days before the month on."""
        since = F.date_sub(first, back)
        return F.sum(F.when((F.col("day") >= since) & (F.col("day") < F.date_add(since, length)), F.col("trips"))) / length

    past_year = F.when(F.col("day") >= F.date_sub(first, YEAR_DAYS), F.col("trips")).otherwise(0)
    seen = known.agg(
        daily(RECENT_DAYS, RECENT_DAYS).alias("recent"),
        daily(YEAR_DAYS, days).alias("then"),
        daily(YEAR_DAYS + RECENT_DAYS, RECENT_DAYS).alias("before_then"),
        F.sum(past_year).alias("year"),
    ).first()
    season = seen["then"] / seen["before_then"] if seen["then"] and seen["before_then"] else 1.0
    level = (seen["recent"] or 0.0) * season / (seen["year"] or 1) ** 2

    hours = known.groupBy("hour").agg(F.sum(past_year).alias("in_hour"))
    zones = known.groupBy("PULocationID").agg(F.sum(past_year).alias("in_zone"))
    each = zones.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1)))).withColumn("hour", F.col("n") % 24)
    return each.join(F.broadcast(hours), "hour", "left").select(
        F.expr(f"timestampadd(HOUR, n, TIMESTAMP_NTZ'{month.isoformat()} 00:00:00')").alias("hour_start"),
        "PULocationID",
        (F.lit(level) * F.col("in_zone") * F.coalesce("in_hour", F.lit(0))).alias("expected_pickups"),
    )
