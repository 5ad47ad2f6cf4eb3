"""The fare to expect for a trip, learned from earlier trips.

The model is a table of median fares: for trips of the same rate code, about
the same distance and about the same duration, and, where too few of these are
known, for less narrow groups, down to all trips.  A median does not follow
refunds and absurd amounts, and every trip falls into some group, so every
trip gets a finite fare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.money import finite
from tripledger.functions.time import duration_minutes
from tripledger.operators.lookup import bounded_broadcast
from tripledger.sources.files import sink_parquet_overwrite

GROUPS = ("rate", "miles", "minutes", "wide_miles", "wide_minutes")
#: Group columns of each level of the model, narrowest first.
LEVELS = (
    ("rate", "miles", "minutes"),
    ("rate", "wide_miles", "wide_minutes"),
    ("wide_miles", "wide_minutes"),
    ("rate", "miles"),
    ("rate", "minutes"),
    ("rate",),
    (),
)
#: Fares a group needs to be used.
LEAST_FARES = 8


def _groups() -> dict[str, Column]:
    """Rate code, and steps of distance and duration that widen with them; -1 where a value makes no sense."""
    distance, minutes = F.col("trip_distance"), duration_minutes()

    def steps(value: Column, limit: int, scale: float) -> Column:
        return F.when((value > 0) & (value <= limit), F.floor(F.sqrt(value) * scale)).otherwise(-1).cast("int")

    return {
        "rate": F.coalesce(F.col("RatecodeID").cast("long"), F.lit(-1)),
        "miles": steps(distance, 100, 5.0),
        "minutes": steps(minutes, 300, 3.0),
        "wide_miles": steps(distance, 100, 2.0),
        "wide_minutes": steps(minutes, 300, 1.0),
    }


def learn_fares(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``level``, the group columns and ``fare``: median fares of all groups; NULL where a level does not use a column."""
    fares = trips.where(finite(F.col("fare_amount"))).select("fare_amount", *(c.alias(n) for n, c in _groups().items()))
    sets = ", ".join(f"({', '.join(level)})" for level in LEVELS)
    unused = " + ".join(f"grouping({name}) * {1 << i}" for i, name in enumerate(GROUPS))
    return fares.sparkSession.sql(
        f"""SELECT {unused} AS level, {', '.join(GROUPS)}, percentile_approx(fare_amount, 0.5, {accuracy}) AS fare
        FROM {{fares}} GROUP BY GROUPING SETS ({sets}) HAVING count(*) >= {LEAST_FARES} OR {unused} = {(1 << len(GROUPS)) - 1}""",
        fares=fares,
    )


def save_model(model: DataFrame, path: str) -> None:
    sink_parquet_overwrite(model, path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def estimate_fares(trips: DataFrame, model: DataFrame) -> DataFrame:
    """``trips`` with ``expected_fare``, which no money column of a trip has a part in.

    Without any learned fare the expected fare is 0.
    """
    known = trips.withColumns({f"_{name}": column for name, column in _groups().items()})
    for level in LEVELS:
        code = sum(1 << i for i, name in enumerate(GROUPS) if name not in level)
        part = model.where(F.col("level") == code).select(*(F.col(n).alias(f"_{n}") for n in level), F.col("fare").alias(f"_fare{code}"))
        part = bounded_broadcast(part)
        known = known.join(part, [f"_{n}" for n in level], "left") if level else known.join(part, F.lit(True), "left")
    fares = [F.col(f"_fare{sum(1 << i for i, name in enumerate(GROUPS) if name not in level)}") for level in LEVELS]
    return known.select(*trips.columns, F.coalesce(*fares, F.lit(0.0)).alias("expected_fare"))
