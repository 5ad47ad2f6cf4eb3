"""Connected components of an edge table, by alternating star contraction.

Every round is two grouped minima and two joins on node ids, so a node with
very many edges is split like any skewed join key, and the number of rounds
grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that can reach a smaller one.

    ``edges`` has integer columns ``a`` and ``b``; direction, repeated edges
    and loops do not matter, and edges with a null end are ignored.  The
    component is the smallest node reachable.  That smallest node itself, and
    nodes without edges, are left out: they are their own component.
    """
    u, v, low = F.col("u"), F.col("v"), F.col("low")
    current = stage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "component-edges",
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen or not state[0]:
            return current.select(u.alias("node"), v.alias("component"))
        seen = state
        both = current.unionByName(current.select(v.alias("u"), u.alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), u).alias("low"))
        large = both.join(lowest, "u").where(v > u).select(v.alias("u"), low.alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (
            large.join(lowest, "u").where(v != low).select(v.alias("u"), low.alias("v"))
            .unionByName(lowest.select("u", low.alias("v")))
            .distinct()
        )
        current = stage(small, "component-edges")
