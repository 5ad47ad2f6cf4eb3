"""Session settings and the shared work folder.

The library never creates a session or sets a master: callers (a
``spark-submit`` entry point, a notebook, a test) own the session.  Jobs that
write intermediate or published tables under a scratch location use
``work_dir``, which sits below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) so every executor can reach it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are designed for.  They are all adjustable at
# runtime, so a job can apply them to a session it was handed.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs rely on for adaptive planning."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Falls back to a folder set with ``SparkContext.setCheckpointDir``.  Raises
    when neither is set, because a machine-local default would not be visible
    to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tripledger/{name}-{uuid.uuid4().hex[:12]}"
