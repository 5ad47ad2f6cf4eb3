"""Landed file deliveries.

Each landed file is named by ``source_file``; each delivery of it by
``loaded_at``.  When a file was delivered more than once, only its latest
delivery is current.  The set of deliveries is tiny next to the trips (one row
per landed file), so it is computed with a partial aggregate and then used to
filter the trips with a semi-join: the trips are never shuffled by file name,
which would put all rows of a large file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.lookup import bounded_broadcast


def latest_deliveries(trips: DataFrame) -> DataFrame:
    """One row per ``source_file`` with the ``loaded_at`` of its latest delivery."""
    return trips.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))


def current_rows(trips: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Rows of the latest delivery of each landed file, all columns unchanged.

    ``latest`` may pass a precomputed (and possibly broadcast) delivery list
    to share between several reports.  Otherwise it is broadcast after a check
    of its size, so that the trips are not shuffled by file.
    """
    if latest is None:
        latest = bounded_broadcast(latest_deliveries(trips))
    return trips.join(latest, ["source_file", "loaded_at"], "left_semi").select(*trips.columns)
