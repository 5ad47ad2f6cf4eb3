"""Tables written to the cluster's shared checkpoint folder between steps.

A written table cuts the lineage: a lost executor costs a re-read, not a
recomputation, and each following step sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripledger.session import work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and return it read back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
