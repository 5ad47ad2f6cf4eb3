"""Remove passages that an earlier document already holds, by De Bruijn compaction.

Every window of k consecutive words is an edge of a De Bruijn graph over all
texts, with the coordinates (document, word position) of each place it comes
from.  Edges are dealt out by their minimizer, the smallest hash among the
short word groups inside the window, so a run of neighbouring edges travels as
one piece and equal edges always meet.  Where edges of a document repeat those
of an earlier one, they are compacted into nonbranching paths: stretches in
which the positions in both documents advance in step.  Edges are known by
64-bit hashes, so the words of every path are compared with those at its source
before anything is cut.  Should any differ, all edges are hashed anew with a
keyed digest of each word.  Joining a document's paths with its text gives the
words to cut.

Within a run of documents only the first source of an edge is sent on, so a
passage shared by very many documents reaches the shuffle once per run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.staging import stage
from tripledger.llm.word_hashes import SPACE, Words, mix, read_words

#: Words of the groups among which a window's minimizer is chosen.
MINIMIZER_WORDS = 4
#: Shuffle buckets for each shuffle partition; a reducer holds one bucket at a time.
SLOTS_PER_PARTITION = 2
#: Bytes of text whose edges are looked at together before the shuffle.
RUN_BYTES = 6 << 20

_PATH = [("doc", "<i8"), ("start", "<i8"), ("edges", "<i8"), ("source", "<i8"), ("source_start", "<i8")]
_PIECES = "slot int, docs binary, starts binary, edges binary, keys binary, paths binary"


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13
) -> DataFrame:
    """``docs`` with repeated passages cut from the text.

    A word goes when a window of ``window`` words covers it whose word
    sequence also starts in a document with a smaller id.  Windows are judged
    on the input, not on what is left.  A repeated passage inside one document
    stays, and so does the first document of each group of copies.  Text that
    loses nothing stays as it is; elsewhere the words left keep the white
    space after them.  Null text stays null and has no words.

    Adds ``n_words`` (of the input) and ``n_removed``; they and the new text
    replace columns of the same names.  Rows that share an id are left whole,
    as a place in their document would not tell which row it is in; documents
    with larger ids are still cut because of them.
    """
    if window < MINIMIZER_WORDS:
        raise ValueError(f"window must have at least {MINIMIZER_WORDS} words")
    ids = docs.select(F.col(id_column).cast("long").alias("id"))
    shared = stage(ids.groupBy("id").count().where("count > 1").select("id"), "shared-ids")
    for key in count():
        paths = stage(repeated_paths(docs, id_column, text_column, window, key), "repeated-paths")
        if _same_words(docs, paths, shared, id_column, text_column, window):
            break
    paths = paths.join(shared, F.col("doc_id") == F.col("id"), "left_anti")
    cuts = paths.groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges")).alias("cuts"))
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    joined = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), row
    ).join(cuts.withColumnRenamed("doc_id", "id"), "id", "left")
    schema = f"row {joined.schema['row'].dataType.simpleString()}, new_text string, words long, removed long"
    done = joined.select("text", "cuts", "row").mapInArrow(partial(_cut, window=window), schema)
    new = {text_column: "new_text", "n_words": "words", "n_removed": "removed"}
    kept = [F.col(new.pop(name)).alias(name) if name in new else F.col(f"row.`{name}`") for name in docs.columns]
    return done.select(*kept, *(F.col(value).alias(name) for name, value in new.items()))


def repeated_paths(docs: DataFrame, id_column: str, text_column: str, window: int, key: int = 0) -> DataFrame:
    """Maximal stretches of repeated edges found in each shuffle bucket.

    Edges count as equal when their hashes are.  A ``key`` other than 0 takes
    slower word hashes, different for each key.

    One row says that ``edges`` consecutive windows of ``doc_id`` from word
    ``start`` on are those of ``source_id`` from word ``source_start`` on.
    """
    slots = SLOTS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = (
        docs.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).cast("long"), F.col(text_column))
        .mapInArrow(partial(_pieces, window=window, slots=slots, key=key), _PIECES)
    )
    return (
        pieces.repartition("slot").sortWithinPartitions("slot")
        .mapInArrow(_compact, "doc_id long, start long, edges long, source_id long, source_start long")
    )


def _same_words(
    docs: DataFrame, paths: DataFrame, shared: DataFrame, id_column: str, text_column: str, window: int
) -> bool:
    """Whether every path has the same words in its document as at its source.

    Each end adds a digest of the source's coordinates and of its own words to
    a sum, with opposite signs, so no text travels to the other end.  An edge
    whose true source is hidden behind another one with the same hash shows
    here too, as a path whose words differ.  Paths of ``shared`` ids, which
    several rows have, are not compared, as it is open which row they come from.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    for end in ("doc_id", "source_id"):
        paths = paths.join(shared, F.col(end) == F.col("id"), "left_anti")
    source = ["source_id", "source_start", "edges"]
    one = F.lit(1).cast("long")
    ends = paths.select(F.col("doc_id").alias("id"), "start", *source, one.alias("times")).unionByName(
        paths.groupBy(source).agg((-F.count("*")).alias("times"))
        .select(F.col("source_id").alias("id"), F.col("source_start").alias("start"), *source, "times")
    )
    spans = stage(ends.groupBy("id").agg(F.collect_list(F.struct("start", *source, "times")).alias("spans")), "path-ends")
    sums = texts.join(spans, "id").select("text", "spans").mapInArrow(partial(_digests, window=window), "low long, high long")
    return all((total or 0) % (1 << 32) == 0 for total in sums.agg(F.sum("low"), F.sum("high")).first())


def _digests(batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, low, high = batch.column(1), 0, 0
        opens = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(spans).to_numpy())])
        flat = spans.flatten()
        starts, ids, places, edges, times = (flat.field(i).to_numpy() for i in range(5))
        for row, words in read_words(batch.column(0)):
            # All words in a row, each followed by one space.
            at = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
            plain, letters = np.full(at[-1], ord(" "), np.uint8), np.ones(at[-1], bool)
            letters[at[1:] - 1] = False
            plain[letters] = words.data[~SPACE[words.data]]
            own = slice(opens[row], opens[row + words.texts])
            first = starts[own] + np.repeat(words.first[:-1], np.diff(opens[row : row + words.texts + 1]))
            bounds = zip(at[first].tolist(), at[first + edges[own] + window - 1].tolist(), strict=True)
            salts = np.stack([ids[own], places[own]], axis=1).astype("<i8")
            view = memoryview(plain)
            for (a, b), salt, n in zip(bounds, salts, times[own].tolist(), strict=True):
                digest = blake2b(view[a:b], digest_size=8, salt=salt.tobytes()).digest()
                low, high = low + n * int.from_bytes(digest[:4]), high + n * int.from_bytes(digest[4:])
        halves = [pa.array([half % (1 << 32)], pa.int64()) for half in (low, high)]
        yield pa.RecordBatch.from_arrays(halves, ["low", "high"])


def _repeats(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mask of the edges that a smaller document holds too, and their paths.

    A path ends where the next edge is not repeated, or where it comes from
    another document or another place: there the graph branches.
    """
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])) if len(keys) else order
    sizes = np.diff(np.append(heads, len(keys)))
    several = np.repeat(sizes > 1, sizes)
    at = order[several]
    group = np.repeat(np.arange(len(heads)), sizes)[several]
    by = np.lexsort((starts[at], docs[at], group))
    at, group = at[by], group[by]
    lead = np.concatenate([[True], group[1:] != group[:-1]]) if len(at) else np.zeros(0, bool)
    source = at[lead][np.cumsum(lead) - 1] if len(at) else at
    again = docs[at] > docs[source]
    at, source = at[again], source[again]
    mask = np.zeros(len(keys), bool)
    mask[at] = True
    by = np.lexsort((starts[at], docs[at]))
    at, source = at[by], source[by]
    where = np.stack([docs[at], starts[at] - np.arange(len(at)), docs[source], starts[source] - np.arange(len(at))])
    opens = np.flatnonzero(np.concatenate([[True], (where[:, 1:] != where[:, :-1]).any(axis=0)])) if len(at) else at
    paths = np.zeros(len(opens), _PATH)
    paths["doc"], paths["start"] = docs[at[opens]], starts[at[opens]]
    paths["source"], paths["source_start"] = docs[source[opens]], starts[source[opens]]
    paths["edges"] = np.diff(np.append(opens, len(at)))
    return mask, paths


def _keyed_hashes(words: Words, key: int) -> np.ndarray:
    data, secret = words.data.tobytes(), key.to_bytes(8)
    spans = zip(words.starts.tolist(), words.ends.tolist(), strict=True)
    return np.frombuffer(b"".join(blake2b(data[a:b], digest_size=8, key=secret).digest() for a, b in spans), np.uint64)


def _edges(batch: pa.RecordBatch, window: int, key: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per run of texts: document, word position, hash and minimizer of every window."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for row, words in read_words(batch.column(1), chunk_bytes=RUN_BYTES):
        if key:
            words.hashes = _keyed_hashes(words, key)
        # The words are let go before the edges are used, as both take much memory.
        run = [_run_edges(words, ids[row : row + words.texts], window)]
        del words
        if len(run[0][0]):
            yield run.pop()


def _run_edges(words: Words, ids: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    span = window - MINIMIZER_WORDS + 1
    at, keys = words.windows(window)
    spot, groups = words.windows(MINIMIZER_WORDS)
    least = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    least[spot] = groups
    reach = 1
    while 2 * reach <= span:
        least[:-reach] = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[at], least[at + span - reach])
    text = np.searchsorted(words.first, at, side="right") - 1
    return ids[text], at - words.first[text], keys, least


def _pieces(batches, window: int, slots: int, key: int) -> Iterator[pa.RecordBatch]:
    for docs, starts, keys, least in chain.from_iterable(_edges(batch, window, key) for batch in batches):
        mask, paths = _repeats(keys, docs, starts)
        docs, starts, keys, least = (x[~mask] for x in (docs, starts, keys, least))
        new = np.concatenate([[True], (least[1:] != least[:-1]) | (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)])
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(keys)))
        slot = ((mix(least[heads]) >> np.uint64(32)) % np.uint64(slots)).astype(np.int32)
        order = np.argsort(slot, kind="stable")
        by_slot = np.repeat(slot, sizes)
        keys = keys.astype("<u8")[np.argsort(by_slot, kind="stable")]
        columns = [x[order] for x in (docs[heads].astype("<i8"), starts[heads].astype("<i8"), sizes.astype("<u4"))]
        used, opens = np.unique(slot[order], return_index=True)
        ends = np.append(opens[1:], len(order))
        edge_ends = np.cumsum(np.bincount(by_slot, minlength=slots))[used]
        edge_opens = np.concatenate([[0], edge_ends[:-1]])
        blobs = [pa.array([x[i:j].tobytes() for i, j in zip(opens, ends, strict=True)], pa.binary()) for x in columns]
        blobs.append(pa.array([keys[i:j].tobytes() for i, j in zip(edge_opens, edge_ends, strict=True)], pa.binary()))
        names = [x.split()[0] for x in _PIECES.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *blobs, pa.nulls(len(used), pa.binary())], names)
        if len(paths):
            known = [pa.array([int(docs[0]) % slots], pa.int32()), *[pa.nulls(1, pa.binary())] * 4, pa.array([paths.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(known, names)


def _compact(batches) -> Iterator[pa.RecordBatch]:
    def meet(rows: list[tuple]) -> np.ndarray:
        docs, starts, sizes, keys = (
            np.concatenate([np.frombuffer(row[i].as_buffer(), kind) for row in rows])
            for i, kind in enumerate(("<i8", "<i8", "<u4", "<u8"))
        )
        inside = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return _repeats(keys, np.repeat(docs, sizes), np.repeat(starts, sizes) + inside)[1]

    def rows_of(paths: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.ascontiguousarray(paths[name])) for name, _ in _PATH]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "edges", "source_id", "source_start"])

    slot, held = None, []
    for batch in batches:
        for here, *blobs, paths in zip(*batch.columns, strict=True):
            if paths.is_valid:
                yield rows_of(np.frombuffer(paths.as_buffer(), _PATH))
                continue
            if held and here.as_py() != slot:
                yield rows_of(meet(held))
                held = []
            slot = here.as_py()
            held.append(tuple(blobs))
    if held:
        yield rows_of(meet(held))


def _cut(batches, window: int) -> Iterator[pa.RecordBatch]:
    """Join each document's paths into spans of words and cut these from its text."""
    for batch in batches:
        text, cuts = batch.column(0), batch.column(1)
        flat = cuts.flatten()
        cut_starts, cut_edges = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(2))
        last = np.cumsum(np.nan_to_num(pa.compute.list_value_length(cuts).to_numpy(zero_copy_only=False)).astype(np.int64))
        first = np.concatenate([[0], last[:-1]]).astype(np.int64)
        out, n_words, n_removed = [], [], []
        for row, words in read_words(text):
            for i in range(words.texts):
                w, end = words.first[i], words.first[i + 1]
                n_words.append(int(end - w))
                at = slice(first[row + i], last[row + i])
                if at.start == at.stop:
                    out.append(text[row + i])
                    n_removed.append(0)
                    continue
                depth = np.zeros(end - w + 1, np.int64)
                np.add.at(depth, cut_starts[at], 1)
                np.add.at(depth, cut_starts[at] + cut_edges[at] + window - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                n_removed.append(int(gone.sum()))
                starts = np.append(words.starts[w:end], words.offsets[i + 1])
                edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                spans = zip(starts[edges[::2]], starts[edges[1::2]], strict=True)
                out.append(pa.scalar(b"".join(words.data[a:b].tobytes() for a, b in spans).decode(), pa.string()))
        new = pa.array([x.as_py() for x in out], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(2), new, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["row", "new_text", "words", "removed"],
        )
