"""The trip table ready for analysis: each trip once, impossible times set aside.

* ``label_trips`` gives one row per trip, in its latest version, with the
  ``problem`` of its times.
* ``write_clean_table`` stores the trips without a problem and the quarantine
  of all others as two tables, in one pass.
* ``peak_trips_in_progress`` and ``shared_ride_savings`` are reports on the
  clean trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.functions.time import epoch_micros
from tripledger.operators.deliveries import current_rows

START, END = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def time_problem() -> Column:
    """What is impossible about a trip's times, the first that applies; NULL if nothing is."""
    return (
        F.when(F.col(START).isNull() | F.col(END).isNull(), "missing_time")
        .when(F.col(END) < F.col(START), "ends_before_start")
        .when(epoch_micros(START) > F.unix_micros("loaded_at"), "starts_after_landing")
    )


def label_trips(trips: DataFrame) -> DataFrame:
    """One row per ``trip_id`` among the current rows, with its ``problem``.

    If several files hold a trip, the row that landed last stands.  Rows are
    spread by trip id, which no file or zone can make uneven.
    """
    latest = Window.partitionBy("trip_id").orderBy(F.col("loaded_at").desc(), F.col("source_file").desc())
    once = current_rows(trips).withColumn("_version", F.row_number().over(latest)).where("_version = 1")
    return once.drop("_version").withColumn("problem", time_problem())


LABEL_TRIPS_SQL = """
SELECT * EXCLUDE (version),
       CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
            WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'ends_before_start'
            WHEN tpep_pickup_datetime > loaded_at AT TIME ZONE 'UTC' THEN 'starts_after_landing' END AS problem
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS version FROM trips
      WHERE (source_file, loaded_at) IN (SELECT source_file, max(loaded_at) FROM trips GROUP BY 1))
WHERE version = 1
"""


def write_clean_table(trips: DataFrame, root: str) -> None:
    """Replace ``<root>/part=clean`` and ``<root>/part=quarantine`` with the labelled trips."""
    part = F.when(F.col("problem").isNull(), "clean").otherwise("quarantine")
    label_trips(trips).withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(root)


def read_labelled_trips(spark: SparkSession, root: str, schema) -> DataFrame:
    """Both tables together; trips of the quarantine are those with a ``problem``."""
    return spark.read.schema(schema).parquet(root).drop("part")


def clean_trips(trips: DataFrame) -> DataFrame:
    """The trips without a problem, each once."""
    return label_trips(trips).where("problem IS NULL").drop("problem")


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """The most clean trips under way at once on each date, and the first instant with that many.

    A trip is under way from its pick-up up to, but not including, its
    drop-off.  Starts and ends become changes of the number under way; the
    number is added up within each hour, and each hour begins with what the
    hours before it left.  So no task needs more than one hour's instants,
    and what is added up over all hours is one row per hour.
    """
    runs = clean_trips(trips).where(F.col(END) > F.col(START)).select(START, END)
    change = runs.select(F.explode(F.array(
        F.struct(F.col(START).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(END).alias("at"), F.lit(-1).alias("change")),
    )).alias("e")).select("e.*")
    # A day on which trips run on without any start or end still begins with them.
    midnights = runs.select(
        F.explode(F.expr(f"sequence(to_date({START}), to_date({END} - INTERVAL 1 MICROSECOND))")).alias("date")
    ).distinct().select(F.col("date").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    changes = change.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("date", F.to_date("at")).withColumn("hour", F.hour("at"))

    hours = changes.groupBy("date", "hour").agg(F.sum("change").alias("change"))
    earlier = Window.orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("date", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("date", "hour").orderBy("at")
    under_way = changes.withColumn("inside", F.sum("change").over(so_far)).join(hours, ["date", "hour"])
    peak = F.max(F.struct((F.col("before") + F.col("inside")).alias("trips"), (-epoch_micros("at")).alias("first"), "at"))
    peaks = under_way.groupBy("date").agg(peak.alias("peak"))
    return peaks.where("peak.trips > 0").select("date", F.col("peak.trips").alias("peak_trips"), F.col("peak.at").alias("peak_at"))


PEAK_TRIPS_SQL = f"""
WITH runs AS (
  SELECT tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM ({LABEL_TRIPS_SQL})
  WHERE problem IS NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
days AS (
  SELECT DISTINCT unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS t FROM runs),
changes AS (
  SELECT t, sum(c) AS c FROM (
    SELECT s AS t, 1 AS c FROM runs UNION ALL SELECT e, -1 FROM runs UNION ALL SELECT t, 0 FROM days) GROUP BY t),
running AS (SELECT t, sum(c) OVER (ORDER BY t) AS n FROM changes)
SELECT CAST(t AS DATE) AS date, CAST(max(n) AS BIGINT) AS peak_trips, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM running GROUP BY 1 HAVING max(n) > 0
"""


def _chains(rows: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Join neighbouring spans (``first``, ``last``, ``trips``) that lie at most ``minutes`` apart."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    gap = epoch_micros("first") - epoch_micros(F.lag("last").over(order))
    opened = rows.withColumn("_new", (F.coalesce(gap, F.lit(2**62)) > minutes * 60_000_000).cast("int"))
    return opened.withColumn("_chain", F.sum("_new").over(order)).groupBy(*keys, "_chain").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")
    ).drop("_chain")


def shared_ride_savings(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """Rides saved per zone pair if two clean trips starting within ``minutes`` shared a taxi.

    Trips whose pick-ups follow each other without a longer gap form a chain;
    pairing neighbours saves half of its trips, and no pairing saves more.
    Chains are first built within each day, so that a busy zone pair is spread
    over tasks, and then joined over midnight.
    """
    zones = ["PULocationID", "DOLocationID"]
    starts = clean_trips(trips).select(
        *zones, F.to_date(START).alias("day"), F.col(START).alias("first"), F.col(START).alias("last"), F.lit(1).alias("trips")
    )
    daily = _chains(starts, [*zones, "day"], minutes)
    return _chains(daily, zones, minutes).groupBy(*zones).agg(
        F.sum("trips").alias("trip_count"), F.sum(F.floor(F.col("trips") / 2)).alias("rides_saved")
    )


SHARED_RIDES_SQL = f"""
WITH starts AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS t,
         CASE WHEN tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER w <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS new
  FROM ({LABEL_TRIPS_SQL}) WHERE problem IS NULL
  WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)),
chains AS (
  SELECT *, sum(new) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY t ROWS UNBOUNDED PRECEDING) AS chain FROM starts)
SELECT PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS trip_count, CAST(sum(n // 2) AS BIGINT) AS rides_saved
FROM (SELECT PULocationID, DOLocationID, chain, count(*) AS n FROM chains GROUP BY ALL) GROUP BY ALL
"""
