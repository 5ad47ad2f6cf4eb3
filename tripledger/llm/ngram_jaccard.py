"""Near-duplicate texts by Jaccard similarity of word shingles.

Two texts link when ``intersection / union`` of their shingle sets reaches the
given fraction.  A linked pair must share a token among the first few of each
set under *every* global order of the tokens, so several orders filter at once:

1. rare tokens first makes the candidates, by a join on prefix tokens.  How rare
   a token is, a table of fixed size tells that counts all texts by a hash of
   their tokens.  Tokens that share a place look more common than they are, which
   changes the order but not the links;
2. ascending and descending hash order drop more of them;
3. the pairs left are verified on whole sets.

Texts with equal sets are one representative from the start.  Links are first
sought between each text and the text that shares most of its prefix; after
that only pairs between different groups are compared, which finds every link
that can still join two groups without comparing all copies with each other.
Texts that share a prefix token with a crowd of others are compared in blocks:
a task holds the whole sets of two blocks and returns only links that join
groups, so no pairs of a crowd are ever written or shuffled.  Crowds with the
same first text, such as all the tokens of a much copied text, are one, so that
a set is sent once for them and not once for each token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.components import connected_components
from tripledger.llm.staging import stage
from tripledger.llm.word_hashes import mix, parts_of_batches, read_words

#: Places of the table that tells how rare a token is, and parts in which it is summed.
PLACES = 1 << 22
PARTS = 256
#: A first look at a pair is worth it when the shared prefix tokens are this part of the set.
LIKELY_SHARE = 20
#: A prefix token held by more texts than this has its texts compared in blocks.
CROWD = 64
#: About how many texts, and shingles, a block holds.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 18
#: Size of the bit map of the texts whose sets are needed (8 MB).
ID_BITS = 1 << 26


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    similarity: tuple[int, int] = (80, 100),
) -> DataFrame:
    """One row per text: its id, ``n_shingles`` and ``component_id``.

    ``similarity`` is the least similarity as a fraction (numerator,
    denominator).  Words are lower-cased in A-Z only.  A text with fewer than
    ``words`` words has its whole sequence as one shingle; null, empty and
    blank texts have none and link with nothing.  ``component_id`` is the
    smallest id reachable by links, the text's own id included.  Rows that
    repeat an id are returned each and are expected to repeat its text.  Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_texts_by_place(texts, words))
    signed = stage(
        texts.mapInArrow(
            partial(_signatures, words=words, similarity=similarity, holders=shared),
            "id long, n long, low long, high long, prefix array<long>",
        ),
        "jaccard-signatures",
    )
    same = signed.where("n > 0 AND id IS NOT NULL").groupBy("n", "low", "high").agg(F.min("id").alias("first"))
    copies = stage(signed.select("id", "n", "low", "high").join(same, ["n", "low", "high"]).select("id", "first").distinct(), "jaccard-copies")
    tokens = (
        signed.join(copies.where("id = first").select("id"), "id")
        .dropDuplicates(["id"])
        .select("id", "n", F.explode("prefix").alias("token"))
    )
    everywhere = Window.partitionBy("token")
    tokens = stage(
        tokens.select("*", F.min("id").over(everywhere).alias("leader"), F.max("id").over(everywhere).alias("other"))
        .where("leader < other").drop("other"),
        "jaccard-shared-tokens",
    )
    nearest = (
        tokens.where("id <> leader").groupBy("id", "n", "leader").count().where(f"{LIKELY_SHARE} * count >= n")
        .groupBy("id").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader"))
        .select(F.col("leader").alias("a"), F.col("id").alias("b"))
    )
    nearest = stage(nearest, "jaccard-pairs")
    links = _linked_pairs(nearest, _whole_sets(_ends(nearest), texts, words), similarity)
    tokens = _tokens_between_groups(tokens, connected_components(links))
    pairs = stage(_pairs_between_groups(tokens.where(f"sharers <= {CROWD}"), similarity), "jaccard-pairs")
    blocks = stage(_blocks(tokens.where(f"sharers > {CROWD}")), "jaccard-blocks")
    sets = _whole_sets(_ends(pairs).unionByName(blocks.select("id")), texts, words)
    more = _linked_pairs(pairs, sets, similarity).unionByName(_linked_in_blocks(blocks, sets, similarity))
    equal = copies.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links.unionByName(more).unionByName(equal))
    return (
        signed.select("id", "n")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )


def _tokens_between_groups(tokens: DataFrame, groups: DataFrame) -> DataFrame:
    """Prefix tokens that texts of different groups hold, with each text's group and the token's number of texts."""
    placed = (
        tokens.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    spread = (
        placed.groupBy("token")
        .agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("sharers"))
        .where("x < y")
    )
    return stage(placed.join(spread.select("token", "sharers"), "token"), "jaccard-spread-tokens")


def _pairs_between_groups(tokens: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Pairs of texts of different groups that share enough prefix tokens to be able to link.

    Tokens of crowds are left out: texts that share one are compared in blocks.
    """
    up, down = similarity
    a = tokens.select("token", F.col("id").alias("a"), F.col("n").alias("na"), F.col("component").alias("ca"))
    b = tokens.select("token", F.col("id").alias("b"), F.col("n").alias("nb"), F.col("component").alias("cb"))
    # Of two linked sets, the one whose prefix ends first holds at most its own
    # remaining tokens besides those that both prefixes share.
    needed = f"ceil({up} * (na + nb) / {up + down}) - greatest(ceil({up} * na / {down}), ceil({up} * nb / {down})) + 1"
    return (
        a.join(b, "token")
        .where(f"a < b AND ca <> cb AND {down} * least(na, nb) >= {up} * greatest(na, nb)")
        .groupBy("a", "b", "na", "nb").count()
        .where(f"count >= {needed}")
        .select("a", "b")
    )


def _blocks(crowded: DataFrame) -> DataFrame:
    """(leader, id, component, block) of every text that holds a crowd's token, once for each leader of its crowds.

    Texts that share a crowd's token share its leader.  A group that fills
    blocks of its own gets them, so that they need no comparing with each
    other; the rest of the leader's texts is dealt out by a hash of the id.
    """
    parts = f"greatest(ceil(sum(texts) / {BLOCK_TEXTS}), ceil(sum(shingles) / {BLOCK_SHINGLES}))"
    texts = crowded.select("leader", "id", "component", F.lit(1).alias("texts"), F.col("n").alias("shingles")).distinct()
    own = texts.groupBy("leader", "component").agg(
        F.expr(parts).alias("own"), F.sum("texts").alias("texts"), F.sum("shingles").alias("shingles")
    )
    others = own.where("own = 1").groupBy("leader").agg(F.expr(parts).alias("others"))
    dealt = own.join(others, "leader", "left").select(
        "leader", "component",
        F.expr("if(own > 1, component, null)").alias("alone"), F.expr("if(own > 1, own, others)").alias("parts"),
    )
    return texts.join(dealt, ["leader", "component"]).select(
        "leader", "id", "component", F.xxhash64("leader", "alone", F.pmod(F.xxhash64("id"), "parts")).alias("block")
    )


def _linked_in_blocks(blocks: DataFrame, sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Links between groups of texts that share a crowd's token: enough to connect all groups that link."""
    held = blocks.groupBy("leader", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    x = held.select("leader", F.col("block").alias("x"), F.col("low").alias("xl"), F.col("high").alias("xh"))
    y = held.select("leader", F.col("block").alias("y"), F.col("low").alias("yl"), F.col("high").alias("yh"))
    pairs = x.join(y, "leader").where("x <= y AND least(xl, yl) < greatest(xh, yh)")

    def compare(table: pa.Table) -> pa.Table:
        return _links_of_two_blocks(table, similarity)

    links = (
        pairs.select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
        .join(blocks.select("block", "id", "component").join(sets.where("n > 0"), "id"), "block")
        .groupBy("x", "y").applyInArrow(compare, "a long, b long")
    )
    return stage(links, "jaccard-block-links")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))


def _whole_sets(ids: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(id, n, tokens) of the texts with these ids, and perhaps of a few others.

    A bit map of fixed size tells the scan of the texts which sets can be
    needed, so that others are neither built nor shuffled.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(ID_BITS))
    bits = (
        ids.groupBy((place / 32).cast("int").alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int(pmod(xxhash64(id), {ID_BITS}) % 32)))").alias("bits"))
        .toArrow()
    )
    needed = np.zeros(ID_BITS // 32, np.uint32)
    needed[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(needed)
    return stage(
        texts.select("id", "text", place.alias("place"))
        .mapInArrow(partial(_sets, words=words, needed=shared), "id long, n long, tokens binary"),
        "jaccard-sets",
    )


def _linked_pairs(pairs: DataFrame, sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """The pairs that link, judged on whole sets."""
    a = sets.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("tokens").alias("ta"))
    b = sets.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("tokens").alias("tb"))
    up, down = similarity
    links = (
        pairs.join(a, "a").join(b, "b")
        .where(f"{down} * least(na, nb) >= {up} * greatest(na, nb)")
        .select("a", "b", "ta", "tb")
        .mapInArrow(partial(_linked, similarity=similarity), "a long, b long")
    )
    return stage(links, "jaccard-links")


def prefix_length(size: int, similarity: tuple[int, int]) -> int:
    """Tokens of a set of ``size`` of which a linked set must hold one, under any global order."""
    return size + (-similarity[0] * size // similarity[1]) + 1


def _distinct_shingles(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    for _, found in read_words(column, lower_ascii=True):
        at, hashes = found.windows(words, whole_if_shorter=True)
        bounds = np.searchsorted(at, found.first)
        hashes = hashes.view(np.int64)
        for i in range(found.texts):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])


def _place(tokens: np.ndarray) -> np.ndarray:
    return tokens & (PLACES - 1)


def _texts_by_place(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold a token of each place."""

    def count(batches):
        held = np.zeros(PLACES, np.uint32)
        for batch in batches:
            for found in _distinct_shingles(batch.column(0), words):
                held[_place(found)] += 1
        # Two bytes are enough to tell rare tokens from common ones, and halve the shuffle.
        parts = np.minimum(held, 65535).astype("<u2").reshape(PARTS, -1)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["part", "held"]
        )

    def add(batches):
        sums = {}
        for batch in batches:
            for part, held in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums.setdefault(part, np.zeros(PLACES // PARTS, np.uint32))
                sums[part] += np.frombuffer(held.as_buffer(), "<u2")
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "held"]
        )

    schema = "part int, held binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow()
    table = np.zeros((PARTS, PLACES // PARTS), np.uint32)
    for part, held in zip(rows["part"].to_pylist(), rows["held"], strict=True):
        table[part] = np.frombuffer(held.as_buffer(), np.uint32)
    return table.reshape(-1)


def _signatures(batches, words: int, similarity: tuple[int, int], holders) -> Iterator[pa.RecordBatch]:
    table = holders.value
    for batch in parts_of_batches(batches):
        sizes, low, high, prefixes = [], [], [], []
        for found in _distinct_shingles(batch.column(1), words):
            rarest = np.argsort(table[_place(found)], kind="stable")
            prefixes.append(found[rarest[: prefix_length(len(found), similarity)]] if len(found) else found)
            sizes.append(len(found))
            as_bits = found.view(np.uint64)
            low.append(as_bits.sum(dtype=np.uint64))
            high.append(mix(as_bits).sum(dtype=np.uint64))
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
        values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(np.array(sizes, np.int64)),
                pa.array(np.array(low, np.uint64).view(np.int64)),
                pa.array(np.array(high, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
            ],
            ["id", "n", "low", "high", "prefix"],
        )


def _sets(batches, words: int, needed) -> Iterator[pa.RecordBatch]:
    for batch in parts_of_batches(batches):
        place = batch.column(2).to_numpy()
        keep = (needed.value[place // 32] >> (place % 32).astype(np.uint32)) & 1 == 1
        batch = batch.filter(pa.array(keep))
        found = list(_distinct_shingles(batch.column(1), words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
            ["id", "n", "tokens"],
        )


def _linked(batches, similarity: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    up, down = similarity
    common = partial(np.intersect1d, assume_unique=True)
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2), batch.column(3), strict=True):
            a, b = np.frombuffer(left.as_buffer(), np.int64), np.frombuffer(right.as_buffer(), np.int64)
            i, j = prefix_length(len(a), similarity), prefix_length(len(b), similarity)
            if not len(common(a[:i], b[:j])) or not len(common(a[-i:], b[-j:])):
                keep.append(False)
                continue
            both = len(common(a, b))
            keep.append(down * both >= up * (len(a) + len(b) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _links_of_two_blocks(table: pa.Table, similarity: tuple[int, int]) -> pa.Table:
    """Links that join groups of the texts of block ``x`` with those of block ``y`` (or within one block).

    Every text of ``x`` is held against all of ``y`` at once: first the tokens
    that come first in ascending order, then in descending order, then all.
    """
    up, down = similarity
    ids, group, block = (table[name].to_numpy().copy() for name in ("id", "component", "block"))
    sets = [np.frombuffer(tokens.as_buffer(), np.int64) for tokens in table["tokens"]]
    size = np.array([len(tokens) for tokens in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(size)[:-1])
    prefix = [prefix_length(int(n), similarity) for n in size]
    orders = [
        [c[:p] for c, p in zip(codes, prefix, strict=True)],
        [c[-p:] for c, p in zip(codes, prefix, strict=True)],
        codes,
    ]
    left, right = (np.flatnonzero(block == table[name][0].as_py()) for name in ("x", "y"))
    flat = [np.concatenate([order[i] for i in right]) for order in orders]
    starts = [np.cumsum([0] + [len(order[i]) for i in right[:-1]]) for order in orders]
    held = np.zeros(max(int(c.max()) for c in codes) + 1, bool)
    links = []
    for i in left:
        smaller, larger = np.minimum(size[i], size[right]), np.maximum(size[i], size[right])
        linked = (group[right] != group[i]) & (down * smaller >= up * larger)
        for order, tokens, start in zip(orders, flat, starts, strict=True):
            if not linked.any():
                break
            held[order[i]] = True
            both = np.add.reduceat(held[tokens], start, dtype=np.int64)
            held[order[i]] = False
            linked &= both > 0
        if linked.any():
            linked &= down * both >= up * (size[i] + size[right] - both)
            joined, first = np.unique(group[right[linked]], return_index=True)
            links += [(ids[i], ids[j]) for j in right[linked][first]]
            group[np.isin(group, joined)] = group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
