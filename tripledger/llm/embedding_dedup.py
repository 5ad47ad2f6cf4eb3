"""Near-duplicate embeddings, by NN-descent.

A neighbour graph starts from several orders of the vectors by random
hyperplane signs, in which close vectors tend to stand near each other.  Joins
over neighbours of neighbours refine the lists that are not yet full of links.
A full list may hide more links.  So each stretch of an order also gives enough
links to connect all that are linked in it, however full their lists, and the
links of each connected group are then counted block by block.  At the end a
fixed number of vectors is compared with all others; as long as that finds
links between groups, they and more orders join the graph and it goes again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.components import connected_components
from tripledger.llm.staging import stage
from tripledger.llm.vectors import to_matrix, unit_rows, usable_vectors

#: Neighbours kept for each vector before its list counts as full.
LIST_LENGTH = 10
#: Vectors compared with each other in each stretch of an order.
STRETCH = 256
SIGNS = 40
#: Share of linked pairs that may miss each other in every order.
MISSED = 0.001
ROUNDS = 3
#: Vectors of a group compared at once when lists are enlarged.
BLOCK = 1024
AUDITED = 512


def embedding_groups(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine, in double precision, is at least
    ``threshold``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable by links, the vector's own
    included, and the vector with that id is kept.  Vectors that cannot be
    compared (see ``usable_vectors``) link with nothing, and vectors of
    different lengths do not link.  Other columns are ignored.
    """
    placed = reduce(DataFrame.unionByName, [_linked(part, threshold) for part in usable_vectors(df, id_column, vector_column)])
    own = F.col(id_column).cast("long")
    return (
        df.select(own.alias("id")).join(placed, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_column) == F.col("component_id"))
    )


def _linked(vectors: DataFrame, threshold: float) -> DataFrame:
    """(id, n_links, component_id) of vectors of one length."""
    # Equal vectors are one node of the graph, with a weight.
    copies = stage(vectors.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("weight")), "vector-nodes")
    members = vectors.join(copies, "vector").select("id", "node", "weight")
    count = copies.count()
    graph = bridges = None
    orders = range(_orders_needed(count, threshold))
    while True:
        found = stage(_neighbours_in_orders(copies, orders, threshold), "order-neighbours")
        near, new = found.drop("bridge"), found.where("bridge").select("a", "b")
        graph = near if graph is None else graph.unionByName(near)
        bridges = new if bridges is None else bridges.unionByName(new)
        graph = _descend(stage(_best(graph), "neighbours"), copies, threshold)
        groups = connected_components(graph.where(F.col("cosine") >= threshold).select("a", "b").unionByName(bridges))
        links = stage(_enlarge(copies, groups, threshold), "vector-links")
        if not count:
            break
        missing = stage(_links_between_groups(copies, links, threshold, orders.stop), "missing-links")
        if missing.isEmpty():
            break
        bridges = bridges.unionByName(missing)
        orders = range(orders.stop, 2 * orders.stop)
    placed = members.join(links.select(F.col("id").alias("node"), "links", "component"), "node")
    return placed.select(
        "id", (F.col("links") + F.col("weight") - 1).alias("n_links"), F.col("component").alias("component_id")
    )


def _orders_needed(count: int, threshold: float) -> int:
    """Orders after which a pair at the threshold has met with probability 1 - MISSED."""
    same_sign = 1 - math.acos(min(threshold, 1.0)) / math.pi
    meets = same_sign ** max(1.0, math.log2(max(count, 1) / (STRETCH / 2) + 1))
    return max(2, math.ceil(math.log(MISSED) / math.log(1 - min(meets, 0.999))))


def _neighbours_in_orders(nodes: DataFrame, orders: range, threshold: float) -> DataFrame:
    """(a, b, cosine, bridge): for each vector, close ones that stand near it in some order.

    Rows marked ``bridge`` are links that connect all linked vectors of a stretch.
    """

    def place(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unit_rows(to_matrix(batch.column(1)))
            for order in orders:
                planes = np.random.default_rng(order).standard_normal((x.shape[1], SIGNS))
                code = (x @ planes > 0) @ (1 << np.arange(SIGNS, dtype=np.int64)[::-1])
                blobs = pa.array([row.tobytes() for row in x.astype(np.float64)], pa.binary())
                same = pa.array(np.full(len(x), order, np.int32))
                yield pa.RecordBatch.from_arrays([same, pa.array(code), batch.column(0), blobs], ["order", "code", "node", "x"])

    def compare(batches) -> Iterator[pa.RecordBatch]:
        held, ids, order = np.zeros((0, 1), np.float64), np.zeros(0, np.int64), None
        for batch in batches:
            kinds, new_ids = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            x = np.frombuffer(b"".join(v.as_py() for v in batch.column(3)), np.float64).reshape(len(batch), -1)
            for kind in np.unique(kinds):
                now = kinds == kind
                if kind != order:
                    yield from stretch(held, ids)
                    held, ids, order = x[now], new_ids[now], kind
                else:
                    held, ids = np.concatenate([held, x[now]]), np.concatenate([ids, new_ids[now]])
                while len(ids) >= STRETCH:
                    yield from stretch(held[:STRETCH], ids[:STRETCH])
                    held, ids = held[STRETCH // 2 :], ids[STRETCH // 2 :]
        yield from stretch(held, ids)

    def stretch(x: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(ids) < 2:
            return
        cosine = x @ x.T
        np.fill_diagonal(cosine, -2)
        ends = _spanning_links(cosine >= threshold)
        spans = cosine[ends]
        if len(ids) > LIST_LENGTH:
            cosine[cosine < np.partition(cosine, -LIST_LENGTH, axis=1)[:, -LIST_LENGTH, None]] = -2
        # Twice the threshold's angle: what lies further off cannot be a neighbour's neighbour.
        i, j = np.nonzero(cosine >= 2 * threshold**2 - 1)
        for i, j, values, bridge in ((i, j, cosine[i, j], False), (*ends, spans, True)):
            columns = [ids[i], ids[j], values.astype(np.float64), pa.array(np.full(len(i), bridge))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "cosine", "bridge"])

    return (
        nodes.select("node", "vector").mapInArrow(place, "order int, code long, node long, x binary")
        .repartitionByRange("order", "code", "node").sortWithinPartitions("order", "code", "node")
        .mapInArrow(compare, "a long, b long, cosine double, bridge boolean")
    )


def _spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of links that connect whatever the symmetric matrix connects, fewer than it has rows."""
    waiting = linked.any(axis=1)
    low, high = [], []
    for start in np.flatnonzero(waiting):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            i = reached.pop()
            new = np.flatnonzero(linked[i] & waiting)
            waiting[new] = False
            low += [i] * len(new)
            high += new.tolist()
            reached += new.tolist()
    return np.array(low, np.int64), np.array(high, np.int64)


def _best(graph: DataFrame) -> DataFrame:
    """Each vector's list: its nearest LIST_LENGTH neighbours."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    pairs = graph.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LIST_LENGTH).drop("place")


def _descend(graph: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Add neighbours of neighbours to the lists that are not full of links, until nothing new links."""

    def cosines(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = unit_rows(to_matrix(batch.column(2))), unit_rows(to_matrix(batch.column(3)))
            found = pa.array(np.einsum("ij,ij->i", x, y))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["a", "b", "cosine"])

    for _ in range(ROUNDS):
        links = F.count(F.when(F.col("cosine") >= threshold, 1))
        open_lists = graph.groupBy("a").agg(links.alias("links")).where(F.col("links") < LIST_LENGTH).select("a")
        first = graph.join(open_lists, "a").select("a", F.col("b").alias("middle"))
        second = graph.select(F.col("a").alias("middle"), "b")
        pairs = first.join(second, "middle").where("a <> b").select("a", "b").distinct()
        pairs = pairs.join(graph.select("a", "b"), ["a", "b"], "left_anti")
        x, y = nodes.select(F.col("node").alias("a"), F.col("vector").alias("x")), nodes.select(F.col("node").alias("b"), F.col("vector").alias("y"))
        new = stage(
            pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")
            .mapInArrow(cosines, "a long, b long, cosine double").where(F.col("cosine") >= 2 * threshold**2 - 1),
            "neighbours",
        )
        if new.where(F.col("cosine") >= threshold).isEmpty():
            break
        graph = stage(_best(graph.unionByName(new).unionByName(new.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))), "neighbours")
    return graph


def _enlarge(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, links, component) with every link inside the groups that links connect.

    A group larger than BLOCK is split, and each pair of its parts is a unit of
    work of its own, so no task holds a whole large group.
    """
    placed = nodes.join(groups.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
    placed = placed.select("node", "vector", "weight", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"), F.count("*").alias("size"))
    sizes = stage(sizes.where("size > 1"), "group-sizes")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    units = (
        placed.join(sizes, "component").withColumn("part", part).withColumn("other", other)
        .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "weight", "vector")
        .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "node")
    )

    def count(batches) -> Iterator[pa.RecordBatch]:
        def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            unit = pa.Table.from_batches(rows).combine_chunks()
            part, ids, weights = (unit[c].to_numpy() for c in ("part", "node", "weight"))
            x = unit_rows(to_matrix(unit["vector"].combine_chunks()))
            first = part == part.min()
            if first.all():
                near = x @ x.T >= threshold
                np.fill_diagonal(near, False)
                found = near @ weights
            else:
                near = x[first] @ x[~first].T >= threshold
                found = np.empty(len(ids), np.int64)
                found[first], found[~first] = near @ weights[~first], near.T @ weights[first]
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found.astype(np.int64))], ["id", "links"])

        key, held = None, []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if i == j:
                    continue
                if held and tuple(keys[i]) != key:
                    yield links(held)
                    held = []
                key = tuple(keys[i])
                held.append(batch.slice(i, j - i))
        if held:
            yield links(held)

    counted = units.mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    return (
        placed.select(F.col("node").alias("id"), "component").join(counted, "id", "left")
        .select("id", F.coalesce("links", F.lit(0)).alias("links"), "component")
    )


def _links_between_groups(nodes: DataFrame, links: DataFrame, threshold: float, draw: int) -> DataFrame:
    """(a, b): links of AUDITED vectors, drawn by a hash of ``draw`` and their id, to vectors of other groups."""
    groups = links.select(F.col("id").alias("node"), "component")
    drawn = nodes.orderBy(F.xxhash64("node", F.lit(draw)), "node").limit(AUDITED)
    drawn = drawn.join(groups, "node").select("node", "vector", "component").toArrow()
    ids, own = drawn["node"].to_numpy(), drawn["component"].to_numpy()
    shared = nodes.sparkSession.sparkContext.broadcast(unit_rows(to_matrix(drawn["vector"].combine_chunks())))

    def search(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            component = batch.column(2).to_numpy()
            near = unit_rows(to_matrix(batch.column(1))) @ shared.value.T >= threshold
            i, j = np.nonzero(near & (component[:, None] != own))
            # One link to each other group is enough to join it.
            _, first = np.unique(np.stack([component[i], j]), axis=1, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids[j[first]]), batch.column(0).take(pa.array(i[first]))], ["a", "b"])

    return nodes.join(groups, "node").select("node", "vector", "component").mapInArrow(search, "a long, b long")
