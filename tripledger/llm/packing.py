"""Pack tokenised documents into fixed-length training windows, mixed by source.

Documents queue by source, and deficit round-robin serves the queues, one round
for each window: every queue is credited with its target share of the window,
and the queue with the most credit sends first, until the window is full.  What
a queue could not send, or sent too much, carries over to the next window.
Work is split into lanes of a bounded number of tokens.  Unless told otherwise,
a lane mixes by its own tokens of each source, so no source is left over for
its last windows, and over all lanes the shares are those of the corpus.
Documents are cut wherever a window ends, so only a lane's last window is short.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.staging import stage
from tripledger.llm.word_hashes import parts_of_batches
from tripledger.llm.word_tokens import encode_column, load_word_tokenizer

#: Tokens that one task packs at a time.
LANE_TOKENS = 4_000_000
#: A queue sends no fewer tokens than this at a time, unless its document or the window ends.
LEAST_TURN = 256

_PIECES = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long, source string"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    shares: dict[str, float] | None = None,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    A document is the ids of its whole text followed by ``end_id``; null and
    empty texts are that one id.  ``start`` counts the document's ids before
    the piece and ``doc_tokens`` all of them; ``token_ids`` holds the piece's
    ids as little-endian unsigned 32-bit numbers; ``offset`` is its place in
    sequence ``sequence_id``, which pieces fill without gaps up to ``window``.

    ``shares`` gives target token shares by source; by default they are those
    of the corpus, and sources it leaves out get theirs.  Every document is
    packed whatever the shares: once a source runs out, the others go on.  A
    null source is a source of its own, and other columns are ignored.
    """

    def encode(batches):
        tokenizer = load_word_tokenizer(tokenizer_path)
        kind = "<u2" if max(tokenizer.size, end_id + 1) <= 1 << 16 else "<u4"
        for batch in parts_of_batches(batches):
            ids = [np.append(x, end_id).astype(kind) for x in encode_column(batch.column(2), tokenizer)]
            blobs = pa.array([x.tobytes() for x in ids], pa.binary())
            sizes = pa.array([len(x) for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], sizes, blobs], ["doc_id", "source", "n", "ids"])

    texts = docs.select(F.col(id_column).cast("long"), F.col(source_column).cast("string"), F.col(text_column))
    encoded = stage(texts.mapInArrow(encode, "doc_id long, source string, n long, ids binary"), "packing-tokens")
    total = encoded.agg(F.sum("n")).first()[0] or 0
    lanes = max(1, -(-total // LANE_TOKENS))
    encoded = encoded.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(lanes)))
    targets = _target_shares(encoded, shares or {})
    rows = encoded.withColumn("share", F.lit(None).cast("double"))
    rows = rows.unionByName(targets.withColumns({"doc_id": F.lit(None).cast("long"), "n": F.lit(None).cast("long"), "ids": F.lit(None).cast("binary")}))
    return (
        rows.select("lane", "source", "share", "doc_id", "n", "ids")
        .repartition("lane")
        .sortWithinPartitions("lane", F.col("ids").isNotNull(), F.xxhash64("doc_id", F.lit(1)), "doc_id")
        .mapInArrow(lambda batches: _pack(batches, window), _PIECES)
    )


def _target_shares(encoded: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Target share of each source in each lane."""
    sums = encoded.groupBy("lane", "source").agg(F.sum("n").alias("n"))
    own = F.col("n") / F.sum("n").over(Window.partitionBy("lane"))
    wanted = encoded.sparkSession.createDataFrame([*shares.items()], "name string, wanted double")
    targets = sums.withColumn("own", own).join(wanted, F.col("source").eqNullSafe(F.col("name")), "left")
    return targets.select("lane", "source", F.coalesce("wanted", "own").alias("share"))


def _pack(batches, window: int) -> Iterator[pa.RecordBatch]:
    lane, queues = None, {}
    for batch in batches:
        for here, source, share, doc, n, ids in zip(*batch.columns, strict=True):
            if here.as_py() != lane:
                yield from _windows(lane, queues, window)
                lane, queues = here.as_py(), {}
            if not ids.is_valid:
                queues[source.as_py()] = (share.as_py(), deque())
            else:
                kind = "<u2" if len(ids.as_buffer()) == 2 * n.as_py() else "<u4"
                queues[source.as_py()][1].append((doc.as_py(), np.frombuffer(ids.as_py(), kind)))
    yield from _windows(lane, queues, window)


def _turns(queues: dict, window: int) -> Iterator[tuple]:
    """Deficit round-robin: (source, document, ids, from, to) in the order they are sent."""
    active = {source: [0.0, share, queue, 0] for source, (share, queue) in queues.items() if queue}
    while active:
        total = sum(share for _, share, _, _ in active.values())
        for state in active.values():
            state[0] += window * (state[1] / total if total else 1 / len(active))
        room = window
        while room and active:
            source = max(active, key=lambda name: active[name][0])
            credit, _, queue, at = state = active[source]
            doc, ids = queue[0]
            to = min(len(ids), at + min(room, max(int(credit), LEAST_TURN)))
            yield source, doc, ids, at, to
            room -= to - at
            state[0] -= to - at
            state[3] = to
            if to == len(ids):
                queue.popleft()
                state[3] = 0
                if not queue:
                    del active[source]


def _windows(lane: int | None, queues: dict, window: int) -> Iterator[pa.RecordBatch]:
    """Cut the turns at window ends; neighbouring turns of one document are one piece."""
    pieces, place = [], 0
    names = [x.split()[0] for x in _PIECES.split(", ")]

    def batch() -> pa.RecordBatch:
        columns = zip(*((d, a, b - a, ids[a:b].astype("<u4").tobytes(), len(ids), (lane << 32) + p // window, p % window, s) for s, d, ids, a, b, p in pieces), strict=True)
        kinds = [pa.binary() if x == "token_ids" else pa.string() if x == "source" else pa.int64() for x in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for source, doc, ids, at, to in _turns(queues, window):
        while at < to:
            end = min(to, at + window - place % window)
            last = pieces[-1] if pieces else None
            if last and last[2] is ids and last[4] == at and place % window:
                pieces[-1] = (*last[:4], end, last[5])
            else:
                if len(pieces) >= 4096:
                    yield batch()
                    pieces = []
                pieces.append((source, doc, ids, at, end, place))
            place += end - at
            at = end
    if pieces:
        yield batch()
