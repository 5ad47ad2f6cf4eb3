"""Approximate nearest neighbours by inner product, with one small-world graph per shard.

Each shard of the vectors gets a hierarchical navigable small-world graph held
as flat neighbour arrays.  Vectors are padded with one component so that all
have the same length; then the largest inner product with a query is also the
smallest angle, and one graph serves both.  Equal vectors are one node of the
graph, which stands for the smallest of their ids.  Every query visits every shard,
and the shards' answers, with exact scores, are merged.

Building and searching handle many vectors at once: all walk the graph in step
and each step is a few array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.vectors import to_matrix, usable_vectors

LEAST_SHARDS = 6
SHARD_VECTORS = 100_000
#: Neighbours of a vector on each level.
LINKS = 24
#: Candidates kept on the way when building and when searching.
BUILD_WIDTH = 64
SEARCH_WIDTH = 256
_STEP = 4
_TOGETHER = 512


class SmallWorld:
    """A graph over the rows of a matrix of unit vectors.

    ``levels`` has, from the top down, the rows that take part and their
    neighbours as positions among them, -1 where there is none.
    """

    def __init__(self, x: np.ndarray, seed: int = 0):
        self.x = np.ascontiguousarray(x, np.float32)
        height = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(x))) / np.log(LINKS)).astype(int)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        for level in range(height.max(initial=0), -1, -1):
            rows = np.flatnonzero(height >= level)
            # Rows of the level above come first: they are the ways in.
            rows = rows[np.argsort(-height[rows], kind="stable")]
            self.levels.append((rows, np.full((len(rows), LINKS), -1, np.int32)))
            self._connect()

    def _connect(self) -> None:
        """Insert the lowest level's rows in batches, each at most as large as what is there."""
        rows, near = self.levels[-1]
        x, done = self.x[rows], 0
        while done < len(rows):
            end = min(len(rows), done + min(max(done, 4 * LINKS), _TOGETHER))
            new = np.arange(done, end)
            cosine = x[new] @ x[new].T
            np.fill_diagonal(cosine, -2)
            kept = np.argsort(-cosine, axis=1)[:, :BUILD_WIDTH]
            found, score = new[kept], np.take_along_axis(cosine, kept, axis=1)
            if done:
                old, old_score = self._walk(x[new], BUILD_WIDTH, done)
                found, score = np.concatenate([found, old], axis=1), np.concatenate([score, old_score], axis=1)
            near[new] = self._spread(x, new, found, score)
            self._link_back(x, near, new)
            done = end

    def _link_back(self, x: np.ndarray, near: np.ndarray, new: np.ndarray) -> None:
        to, back = near[new].ravel(), np.repeat(new, LINKS)
        to, back = to[to >= 0], back[to >= 0]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        for i in range(0, len(targets), _TOGETHER):
            rows, count = targets[i : i + _TOGETHER], counts[i : i + _TOGETHER]
            more = np.full((len(rows), count.max()), -1)
            inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            more[np.repeat(np.arange(len(rows)), count), inside] = back[first[i] : first[i] + count.sum()]
            found = np.concatenate([near[rows], more], axis=1)
            repeated = (more[:, :, None] == near[rows][:, None, :]).any(axis=2)
            score = np.einsum("qd,qcd->qc", x[rows], x[found])
            score[found < 0] = -2
            score[:, LINKS:][repeated] = -2
            near[rows] = self._spread(x, rows, found, score)

    @staticmethod
    def _spread(x: np.ndarray, rows: np.ndarray, found: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Choose neighbours in different directions: first candidates closer to the
        row than to those chosen before, then the nearest of the others."""
        order = np.argsort(-score, axis=1)[:, : 2 * BUILD_WIDTH]
        found, score = np.take_along_axis(found, order, axis=1), np.take_along_axis(score, order, axis=1)
        near = x[found]
        between = near @ near.transpose(0, 2, 1)
        chosen = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            hidden = ((between[:, i] > score[:, i, None]) & chosen).any(axis=1)
            chosen[:, i] = ~hidden & (score[:, i] > -2) & (chosen.sum(axis=1) < LINKS)
        best = np.argsort(np.where(score > -2, ~chosen, 2), axis=1, kind="stable")[:, :LINKS]
        out = np.full((len(rows), LINKS), -1, np.int32)
        out[:, : best.shape[1]] = np.where(np.take_along_axis(score, best, axis=1) > -2, np.take_along_axis(found, best, axis=1), -1)
        return out

    def _walk(self, queries: np.ndarray, width: int, ready: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions on the lowest level, nearest first, with scores (-2 where there are fewer)."""
        start = np.zeros((len(queries), 1), np.int64)
        score = None
        for depth, (rows, near) in enumerate(self.levels):
            last = depth == len(self.levels) - 1
            if last and ready is not None and depth and ready < len(self.levels[depth - 1][0]):
                start = np.zeros((len(queries), 1), np.int64)
            start, score = _search_level(self.x, rows, near, queries, start, width if last else min(width, 32))
            if not last:
                # The first rows of the next level are this level's rows, in the same order.
                place = np.empty(len(self.x), np.int64)
                place[self.levels[depth + 1][0]] = np.arange(len(self.levels[depth + 1][0]))
                start = np.where(start >= 0, place[rows[start]], -1)
        return start, score

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the matrix near each query, nearest first, -1 where there are fewer, and their cosines."""
        found, score = self._walk(np.ascontiguousarray(queries, np.float32), width)
        return np.where(found >= 0, self.levels[-1][0][found], -1), score


def _distinct_rows(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row of each distinct vector; all rows ordered by vector, then place; and each vector's number of rows."""
    # Adding zero turns -0.0 into 0.0, so equal vectors have equal bytes.
    whole = np.ascontiguousarray(x + 0.0).view(np.dtype((np.void, x.shape[1] * x.itemsize))).ravel()
    _, first, group = np.unique(whole, return_index=True, return_inverse=True)
    by_place = np.argsort(first)
    number = np.empty(len(first), np.int64)
    number[by_place] = np.arange(len(first))
    group = number[group]
    return first[by_place], np.argsort(group, kind="stable"), np.bincount(group)


def _search_level(x, rows, near, queries, start, width) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one level, all queries in step, _STEP vectors opened at a time."""
    q = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(rows) + 1), bool)
    seen[:, -1] = True
    held, score = np.full((len(queries), width), -1), np.full((len(queries), width), -2, np.float32)
    opened = np.ones((len(queries), width), bool)
    new = start
    while True:
        # A vector reached along two ways in one step counts once.
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        fresh = ~seen[q, new]
        seen[q, new] = True
        values = np.where(fresh, np.einsum("qd,qcd->qc", queries, x[rows[new]]), -2)
        held, score = np.concatenate([held, np.where(fresh, new, -1)], axis=1), np.concatenate([score, values], axis=1)
        opened = np.concatenate([opened, ~fresh], axis=1)
        best = np.argpartition(-score, width - 1, axis=1)[:, :width]
        held, score, opened = (np.take_along_axis(a, best, axis=1) for a in (held, score, opened))
        if opened.all():
            order = np.argsort(-score, axis=1)
            return np.take_along_axis(held, order, axis=1), np.take_along_axis(score, order, axis=1)
        waiting = np.where(opened, -3, score)
        step = min(_STEP, width)
        turn = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
        go = ~np.take_along_axis(opened, turn, axis=1)
        at = np.take_along_axis(held, turn, axis=1)
        np.put_along_axis(opened, turn, True, axis=1)
        new = np.where(go[:, :, None], near[at], -1).reshape(len(queries), -1)


def nearest_vectors(
    df: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    width: int = SEARCH_WIDTH,
) -> DataFrame:
    """The ``k`` nearest other vectors found for each query vector.

    ``is_query`` picks the queries among the rows; every row is searched.  One
    row per query and neighbour: ``query_id``, ``rank`` from 1, the neighbour's
    id as ``vec_id``, and ``score``, the inner product in double precision of
    the vectors as given.  Equal scores go by the smaller id.  A larger
    ``width`` finds more of the true neighbours and takes longer.  Vectors that
    cannot be compared (see ``usable_vectors``) take no part.
    """
    asks = df.where(is_query).select(F.col(id_column).cast("long").alias("id")).distinct().withColumn("asks", F.lit(True))
    vectors = usable_vectors(df, id_column, vector_column)[0].join(asks, "id", "left")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    count, longest = vectors.agg(F.count("*"), F.sqrt(F.max(norm))).first()
    shards = max(LEAST_SHARDS, -(-count // SHARD_VECTORS))
    members = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(0).alias("kind"), "id", "vector")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
    queries = vectors.where("asks").select(everywhere, F.lit(1).alias("kind"), "id", "vector")

    def search(batches):
        shard, parts, graph = None, [], None
        for batch in batches:
            at, kind = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero((at[1:] != at[:-1]) | (kind[1:] != kind[:-1])) + 1), len(at)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if i == j:
                    continue
                ids, x = batch.column(2).to_numpy()[i:j], to_matrix(batch.column(3).slice(i, j - i))
                if at[i] != shard:
                    shard, parts, graph = at[i], [], None
                if kind[i] == 0:
                    parts.append((ids, x))
                    continue
                if not parts:
                    continue
                if graph is None:
                    own_ids, own = (np.concatenate(c) for c in zip(*parts, strict=True))
                    first, order, copies = _distinct_rows(own)
                    own, own_ids = own[first], own_ids[order]
                    scaled = own / longest
                    rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1, keepdims=True)))
                    graph = SmallWorld(np.concatenate([scaled, rest], axis=1))
                for s in range(0, len(ids), _TOGETHER):
                    yield answer(graph, own_ids, copies, own, ids[s : s + _TOGETHER], x[s : s + _TOGETHER])

    def answer(graph, own_ids, copies, own, ids, x) -> pa.RecordBatch:
        length = np.linalg.norm(x, axis=1, keepdims=True)
        found, near = graph.search(np.concatenate([x / length, np.zeros((len(x), 1))], axis=1), max(width, k + 1))
        # Single precision may swap the last ones, so all about as near as the last go on to the exact score.
        q, place = np.nonzero((found >= 0) & (near >= near[:, k, None] - 1e-5))
        rows = found[q, place]
        score = np.einsum("ij,ij->i", x[q], own[rows])
        taken = np.minimum(copies[rows], k + 1)
        inside = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
        others = own_ids[np.repeat((np.cumsum(copies) - copies)[rows], taken) + inside]
        q, score = np.repeat(q, taken), np.repeat(score, taken)
        other = others != ids[q]
        q, score, others = q[other], score[other], others[other]
        order = np.lexsort((others, -score, q))
        order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < k]
        return pa.RecordBatch.from_arrays([ids[q[order]], others[order], score[order]], ["query_id", "vec_id", "score"])

    found = (
        members.unionByName(queries).repartition("shard").sortWithinPartitions("shard", "kind", "id")
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
