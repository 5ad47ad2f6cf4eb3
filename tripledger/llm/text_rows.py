"""Columns computed from whole texts in Arrow batches, beside a table's other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_text_columns(
    docs: DataFrame, source: str, columns: str, compute: Callable[[Iterator[pa.Array]], Iterator[list[pa.Array]]]
) -> DataFrame:
    """``docs`` without the column ``source``, with new columns computed from it.

    ``columns`` names and types them (``"n long, ids binary"``).  ``compute``
    gets the values of each batch and yields the new columns of each, in order.
    New columns replace columns of the same names, in any case of letters.
    """
    names = [part.split()[0] for part in columns.split(",")]
    taken = {name.lower() for name in (source, *names)}
    others = [c for c in docs.columns if c.lower() not in taken]
    rows = docs.select(
        F.col(f"`{source}`").alias("value"), F.struct(*(F.col(f"`{c}`") for c in others), F.lit(0).alias("_")).alias("row")
    )

    def run(batches):
        kept = []

        def values():
            for batch in batches:
                kept.append(batch.column(1))
                yield batch.column(0)

        for made in compute(values()):
            yield pa.RecordBatch.from_arrays([kept.pop(0), *made], ["row", *names])

    done = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {columns}")
    return done.select(*(F.col(f"row.`{c}`") for c in others), *names)
