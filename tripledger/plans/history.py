"""How published reports changed over time.

* ``report_run_history``: row counts of every output of each day's report run,
  from what that run knew.  All past runs are worked out together from the
  times at which each delivery was current, not by running reports again.
* ``record_runs`` keeps such counts in a stored table, one folder per run day.
* ``report_restatements``: each report value on the files as first delivered
  and as delivered last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.functions.money import money_partials, money_total
from tripledger.functions.time import calendar_date
from tripledger.operators.filters import long_trip_condition
from tripledger.operators.lookup import aggregate_by_zone, bounded_broadcast, zone_key
from tripledger.plans.publish import FORMATS, REPORT_ORDER
from tripledger.plans.reports import ZONES_KEYED_SQL

DELIVERY = ["source_file", "loaded_at"]


def utc_date(instant: str = "loaded_at") -> Column:
    """Calendar day in UTC, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def delivery_days(trips: DataFrame, empty: DataFrame) -> DataFrame:
    """Each delivery of rows with ``since`` and ``until``: the first run day that uses it and the first that no longer does.

    At equal ``loaded_at`` a delivery with rows stands against an empty one.
    Deliveries replaced on the day they landed are left out.
    """
    deliveries = trips.select(*DELIVERY, F.lit(True).alias("holds_rows")).distinct()
    deliveries = deliveries.unionByName(empty.select(*DELIVERY, F.lit(False).alias("holds_rows")))
    deliveries = deliveries.groupBy(*DELIVERY).agg(F.max("holds_rows").alias("holds_rows"))
    following = Window.partitionBy("source_file").orderBy("loaded_at")
    days = deliveries.withColumn("since", utc_date()).withColumn("until", F.lead("since").over(following))
    return days.where("holds_rows AND (until IS NULL OR until > since)").select(*DELIVERY, "since", "until")


def _changes(known: DataFrame, keys: list[str]) -> DataFrame:
    """Changes of ``n`` on the days from which a delivery is used and no longer used."""
    return known.select(*keys, F.explode(F.array(
        F.struct(F.col("since").alias("day"), F.col("n")), F.struct(F.col("until").alias("day"), (-F.col("n")).alias("n"))
    )).alias("e")).select(*keys, "e.day", "e.n").where("day IS NOT NULL")


def run_counts(trips: DataFrame, zones: DataFrame, empty: DataFrame) -> DataFrame:
    """(run_date, report, format, row_count) of one run at the end of each UTC day with a delivery.

    A report of groups has a row for each group that any current delivery
    holds.  So each delivery is reduced to its groups, and a group counts from
    the first day on which one of them is current until none is.
    """
    days = bounded_broadcast(delivery_days(trips, empty).persist())
    lookup = zone_key(zones)
    pickup = trips.select(*DELIVERY, F.col("PULocationID").cast("bigint").alias("location_id")).distinct()
    dropoff = trips.select(*DELIVERY, F.col("DOLocationID").cast("bigint").alias("location_id")).distinct()
    groups = {
        "q2_avg_fare_by_zone": pickup.join(lookup, "location_id").select(*DELIVERY, F.to_json(F.struct("Zone", "Borough")).alias("key")),
        "q3_revenue_by_borough": dropoff.join(lookup, "location_id").select(*DELIVERY, F.to_json(F.struct("Borough")).alias("key")),
        "q4_max_tip_per_day": trips.select(*DELIVERY, calendar_date().cast("string").alias("key")),
    }
    held = reduce(DataFrame.unionByName, [g.distinct().withColumn("report", F.lit(name)) for name, g in groups.items()])
    uses = _changes(held.join(days, DELIVERY).withColumn("n", F.lit(1)), ["report", "key"])
    uses = uses.groupBy("report", "key", "day").agg(F.sum("n").alias("n"))
    in_time = Window.partitionBy("report", "key").orderBy("day")
    present = uses.withColumn("here", (F.sum("n").over(in_time) > 0).cast("int"))
    present = present.withColumn("n", F.col("here") - F.coalesce(F.lag("here").over(in_time), F.lit(0)))

    long = trips.where(long_trip_condition()).groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("n"))
    long = _changes(long.join(days, DELIVERY), []).withColumn("report", F.lit("q1_long_trips"))
    changes = present.select("report", "day", "n").unionByName(long.select("report", "day", "n"))

    runs = trips.select("loaded_at").unionByName(empty.select("loaded_at")).select(utc_date().alias("day")).distinct()
    runs = runs.select(F.explode(F.array(*map(F.lit, REPORT_ORDER))).alias("report"), "day", F.lit(0).alias("n"))
    daily = changes.unionByName(runs).groupBy("report", "day").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("report").orderBy("day"))
    counted = daily.select(F.col("day").alias("run_date"), "report", so_far.alias("row_count"))
    return counted.withColumn("format", F.explode(F.array(*map(F.lit, FORMATS))))


def record_runs(counts: DataFrame, history_path: str) -> None:
    """Add the counts of one or more runs to the stored history; a run recorded before is replaced."""
    counts.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(history_path)


def report_run_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The stored history; each count beside that of the run before, and whether it shrank."""
    stored = spark.read.schema("report string, format string, row_count bigint, run_date date").parquet(history_path)
    before = F.lag("row_count").over(Window.partitionBy("report", "format").orderBy("run_date"))
    history = stored.select("run_date", "report", "format", "row_count", before.alias("previous_row_count"))
    return history.withColumn("shrunk", F.coalesce(F.col("row_count") < F.col("previous_row_count"), F.lit(False)))


REPORT_RUN_HISTORY_SQL = f"""
WITH {ZONES_KEYED_SQL.strip()},
deliveries AS (
  SELECT source_file, loaded_at, max(held) AS held FROM (
    SELECT DISTINCT source_file, loaded_at, 1 AS held FROM trips
    UNION ALL SELECT source_file, loaded_at, 0 FROM empty_deliveries) GROUP BY ALL),
runs AS (SELECT DISTINCT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS run_date FROM deliveries),
known AS (
  SELECT run_date, source_file, max(loaded_at) AS loaded_at FROM runs JOIN deliveries
  ON CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= run_date GROUP BY ALL),
cur AS (SELECT run_date, t.* FROM trips t JOIN known USING (source_file, loaded_at)),
counted AS (
  SELECT run_date, 'q1_long_trips' AS report, count(*) AS n FROM cur WHERE passenger_count > 2 AND trip_distance > 5 GROUP BY 1
  UNION ALL SELECT run_date, 'q2_avg_fare_by_zone', count(*) FROM (
    SELECT DISTINCT run_date, Zone, Borough FROM cur JOIN zones_keyed ON PULocationID = location_id) GROUP BY 1
  UNION ALL SELECT run_date, 'q3_revenue_by_borough', count(*) FROM (
    SELECT DISTINCT run_date, Borough FROM cur JOIN zones_keyed ON DOLocationID = location_id) GROUP BY 1
  UNION ALL SELECT run_date, 'q4_max_tip_per_day', count(*) FROM (
    SELECT DISTINCT run_date, CAST(tpep_pickup_datetime AS DATE) FROM cur) GROUP BY 1),
outputs AS (
  SELECT run_date, report, format, coalesce(n, 0) AS row_count FROM runs
  CROSS JOIN (VALUES ('q1_long_trips'), ('q2_avg_fare_by_zone'), ('q3_revenue_by_borough'), ('q4_max_tip_per_day')) r(report)
  CROSS JOIN (VALUES ('parquet'), ('csv')) f(format) LEFT JOIN counted USING (run_date, report))
SELECT *, lag(row_count) OVER w AS previous_row_count, coalesce(row_count < lag(row_count) OVER w, false) AS shrunk
FROM outputs WINDOW w AS (PARTITION BY report, format ORDER BY run_date)
"""


def _exact_total(name: str) -> Column:
    """Aggregate: a money total as a decimal; NULL if it needs more than a decimal can hold."""
    total = F.coalesce(F.sum(f"{name}_cents").cast("decimal(26,10)") / 100, F.lit(0)) + F.coalesce(F.sum(f"{name}_other"), F.lit(0))
    return F.when(F.sum(f"{name}_special").isNull(), total.try_cast("decimal(26,10)"))


def _by_zone(trips: DataFrame, zones: DataFrame, role: str, amount: str, group_by: list[str]) -> DataFrame:
    """Totals and counts of ``amount`` per lookup group, for both versions of the files in one scan."""
    partials, versions = {}, ("first", "current")
    for version in versions:
        value = F.when(F.col(f"_{version}"), F.col(amount))
        partials |= money_partials(value, version)
        partials[f"{version}_amounts"] = F.count(value)

    def finals():
        made = {}
        for version in versions:
            made |= {
                version: money_total(version), f"{version}_exact": _exact_total(version),
                f"{version}_amounts": F.sum(f"{version}_amounts"),
            }
        return made

    return aggregate_by_zone(trips, zones, role, partials, group_by, finals)


def _differ(first: Column, current: Column, exact_first: Column, exact_current: Column) -> Column:
    """Whether two values differ exactly; as doubles where no exact form exists."""
    both = exact_first.isNotNull() & exact_current.isNotNull() & first.isNotNull() & current.isNotNull()
    return F.when(both, exact_first != exact_current).otherwise(~first.eqNullSafe(current))


def report_restatements(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each group of the three grouped reports, on the first and on the latest delivery of every file."""
    span = trips.groupBy("source_file").agg(F.min("loaded_at").alias("_from"), F.max("loaded_at").alias("_to"))
    marked = trips.join(bounded_broadcast(span), "source_file")
    marked = marked.withColumn("_first", F.col("loaded_at") == F.col("_from")).withColumn("_current", F.col("loaded_at") == F.col("_to"))
    marked = marked.where("_first OR _current")

    fares = _by_zone(marked, zones, "pickup", "fare_amount", ["Zone", "Borough"])
    # Means are compared as products, which stay exact where quotients do not.
    count = {v: F.col(f"{v}_amounts").try_cast("decimal(11,0)") for v in ("first", "current")}
    fare = {v: F.when(F.col(f"{v}_amounts") > 0, F.col(v) / F.col(f"{v}_amounts")) for v in ("first", "current")}
    fares = fares.select(
        F.lit("q2_avg_fare_by_zone").alias("report"), "Zone", "Borough", F.lit(None).cast("date").alias("date"),
        fare["first"].alias("first_value"), fare["current"].alias("current_value"),
        _differ(fare["first"], fare["current"], F.col("first_exact") * count["current"], F.col("current_exact") * count["first"]).alias("changed"),
    )
    revenue = _by_zone(marked, zones, "dropoff", "total_amount", ["Borough"])
    revenue = revenue.select(
        F.lit("q3_revenue_by_borough").alias("report"), F.lit(None).cast("string").alias("Zone"), "Borough",
        F.lit(None).cast("date").alias("date"), F.col("first").alias("first_value"), F.col("current").alias("current_value"),
        _differ(F.col("first"), F.col("current"), F.col("first_exact"), F.col("current_exact")).alias("changed"),
    )
    tips = marked.groupBy(calendar_date().alias("date")).agg(
        F.max(F.when(F.col("_first"), F.col("tip_amount"))).alias("first_value"),
        F.max(F.when(F.col("_current"), F.col("tip_amount"))).alias("current_value"),
    ).select(
        F.lit("q4_max_tip_per_day").alias("report"), F.lit(None).cast("string").alias("Zone"),
        F.lit(None).cast("string").alias("Borough"), "date", "first_value", "current_value",
        (~F.col("first_value").eqNullSafe(F.col("current_value"))).alias("changed"),
    )
    return fares.unionByName(revenue).unionByName(tips)


def _values_sql(which: str) -> str:
    rows = f"SELECT * FROM trips WHERE (source_file, loaded_at) IN (SELECT source_file, {which}(loaded_at) FROM trips GROUP BY 1)"
    return f"""
  SELECT 'q2_avg_fare_by_zone' AS report, Zone, Borough, CAST(NULL AS DATE) AS date,
         sum(CAST(fare_amount AS DECIMAL(18, 2))) AS total, count(fare_amount) AS n
  FROM ({rows}) JOIN zones_keyed ON PULocationID = location_id GROUP BY ALL
  UNION ALL
  SELECT 'q3_revenue_by_borough', NULL, Borough, NULL, sum(CAST(total_amount AS DECIMAL(18, 2))), 1
  FROM ({rows}) JOIN zones_keyed ON DOLocationID = location_id GROUP BY ALL
  UNION ALL
  SELECT 'q4_max_tip_per_day', NULL, NULL, CAST(tpep_pickup_datetime AS DATE), max(CAST(tip_amount AS DECIMAL(18, 2))), 1
  FROM ({rows}) GROUP BY ALL"""


REPORT_RESTATEMENTS_SQL = f"""
WITH {ZONES_KEYED_SQL.strip()},
a AS ({_values_sql('min')}),
b AS ({_values_sql('max')})
SELECT coalesce(a.report, b.report) AS report, coalesce(a.Zone, b.Zone) AS Zone, coalesce(a.Borough, b.Borough) AS Borough,
       coalesce(a.date, b.date) AS date, CAST(a.total AS DOUBLE) / nullif(a.n, 0) AS first_value,
       CAST(b.total AS DOUBLE) / nullif(b.n, 0) AS current_value,
       CASE WHEN a.total IS NULL OR b.total IS NULL THEN (a.total IS NULL) <> (b.total IS NULL)
            ELSE a.total * b.n <> b.total * a.n END AS changed
FROM a FULL JOIN b ON a.report = b.report AND a.Zone IS NOT DISTINCT FROM b.Zone
  AND a.Borough IS NOT DISTINCT FROM b.Borough AND a.date IS NOT DISTINCT FROM b.date
"""
