"""Row filters.  Comparisons against literals on stored columns reach the Parquet scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greater_than(column: str, bound) -> Column:
    """Strictly above a literal; NULL (and so a dropped row) when the value is NULL."""
    return F.col(column) > F.lit(bound)


def filter_greater_than(df: DataFrame, column: str, bound) -> DataFrame:
    """Keep rows whose ``column`` is strictly above ``bound``."""
    return df.where(greater_than(column, bound))


def filter_conjunction(df: DataFrame, p: Column, q: Column) -> DataFrame:
    """Keep rows where both predicates are true."""
    return df.where(p & q)


def long_trip_condition(min_passengers=2, min_distance=5) -> Column:
    """More than ``min_passengers`` riders and more than ``min_distance`` miles, both strict."""
    return greater_than("passenger_count", min_passengers) & greater_than(
        "trip_distance", min_distance
    )
