"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_by`` (gapless, ties broken by order_by).

    Spark applies the rank limit per partition before the shuffle
    (window group limit), so each group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
