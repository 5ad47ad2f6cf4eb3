"""Joining trips to the zone lookup.

The lookup has a pick-up role (``PULocationID``) and a drop-off role
(``DOLocationID``).  A trip matches every lookup row whose parsed id equals its
zone id, so a repeated id counts a trip twice and unmatched trips drop out.

Two join shapes are offered:

* ``aggregate_by_zone`` for reports that group by lookup names.  The trip
  side is first reduced to one row per zone id with mergeable partial
  aggregates (partial aggregation runs map-side, so a hot zone holding a
  large share of all trips costs nothing extra).  Only that small table is
  joined with the lookup, and the partials are merged per lookup group.  No
  trip row crosses the network and no broadcast is needed, whatever the
  lookup's size.
* ``attach_zone`` for row-level results.  The lookup is broadcast only after
  its row count and byte size have been measured against a bound; a larger
  lookup is joined with a shuffle, where adaptive skew handling splits the
  partitions of hot zones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.sources.tables import keyed_zones

# Largest lookup broadcast to every executor.  The zone lookup has a few
# hundred rows; anything far beyond these bounds is joined with a shuffle.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

ROLE_COLUMNS = {"pickup": "PULocationID", "dropoff": "DOLocationID"}


def lookup_fits_broadcast(
    df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> bool:
    """Measure a lookup's rows and text bytes with one small aggregate.

    Bounds default to ``BROADCAST_MAX_ROWS`` and ``BROADCAST_MAX_BYTES``.
    The rows are counted where they lie, so a table that is unexpectedly large
    never meets in one task.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    max_bytes = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    sized = df.select(
        F.lit(1).alias("one"),
        sum(
            (F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0)) + 8)
            for f in df.schema.fields
        ).alias("bytes"),
    )
    row = sized.agg(F.count("one").alias("rows"), F.sum("bytes").alias("bytes")).first()
    rows, size = row["rows"], row["bytes"] or 0
    return rows <= max_rows and size <= max_bytes


def bounded_broadcast(df: DataFrame, **bounds) -> DataFrame:
    """``broadcast(df)`` when it passes the size check, else ``df`` unchanged."""
    return F.broadcast(df) if lookup_fits_broadcast(df, **bounds) else df


def zone_key(zones: DataFrame, columns: Sequence[str] = ("Zone", "Borough")) -> DataFrame:
    """Lookup rows with a usable id: ``location_id`` plus the requested name columns."""
    keyed = zones if "location_id" in zones.columns else keyed_zones(zones)
    return keyed.where(F.col("location_id").isNotNull()).select("location_id", *columns)


def attach_zone(
    trips: DataFrame,
    zones: DataFrame,
    role: str = "pickup",
    columns: Sequence[str] = ("Zone", "Borough"),
    prefix: str = "",
) -> DataFrame:
    """Inner-join each trip to every lookup row matching its zone id in ``role``.

    Adds the lookup's ``columns`` (optionally renamed with ``prefix``).
    """
    trip_key = ROLE_COLUMNS[role]
    lookup = zone_key(zones, columns)
    lookup = lookup.select(
        F.col("location_id").alias("_zone_key"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    lookup = bounded_broadcast(lookup)
    joined = trips.join(lookup, F.col(trip_key).cast("bigint") == F.col("_zone_key"), "inner")
    return joined.drop("_zone_key")


def aggregate_by_zone(
    trips: DataFrame,
    zones: DataFrame,
    role: str,
    partials: dict[str, Column],
    group_by: Sequence[str],
    finals: Callable[[], dict[str, Column]],
    extra_keys: Sequence[Column] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate trips per lookup group by merging per-zone-id partials.

    ``partials`` maps names to aggregate expressions over trip rows (sums and
    counts: anything whose values can be added up again).  They are computed
    per zone id (and per ``extra_keys``), joined to every matching lookup
    row, and merged per ``extra_keys`` + ``group_by`` with ``finals`` (a
    function returning aggregate expressions over the partial columns).
    Summing a partial once per matching lookup row counts a trip once per
    matching row, exactly as a row-level join would.
    """
    trip_key = ROLE_COLUMNS[role]
    per_id = trips.groupBy(
        F.col(trip_key).cast("bigint").alias("_zone_key"), *extra_keys
    ).agg(*[expr.alias(name) for name, expr in partials.items()])
    lookup = zone_key(zones, columns or [c for c in group_by if not c.startswith("_")])
    lookup = lookup.withColumnRenamed("location_id", "_zone_key")
    joined = per_id.join(lookup, "_zone_key", "inner")
    key_names = [c for c in per_id.columns if c not in partials and c != "_zone_key"]
    final_exprs = finals()
    return joined.groupBy(*key_names, *group_by).agg(
        *[expr.alias(name) for name, expr in final_exprs.items()]
    )
