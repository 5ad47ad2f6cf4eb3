"""Drawing the documents that look most like a target collection.

Runs of words are counted in hash buckets, over the corpus and over the
target.  A bucket's gain says how much likelier the target holds it; a
document's weight is the mean gain of its runs.  Adding random noise of the
Gumbel kind to the weights and taking the highest sums draws documents without
replacement, in proportion to their likelihood ratio.

Weights come from bit-sliced sums: bit ``i`` of all bucket counts of a
document is one plane of bits, and so is bit ``j`` of all gains.  The planes'
common ones, counted and shifted by ``i + j``, add up to the exact sum of
counts times gains.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.staging import stage
from tripledger.llm.text_rows import add_text_columns

BUCKETS = 10_000
#: Bytes of a text whose words are held at a time.
CHUNK_BYTES = 1 << 20

#: Letters and digits of ASCII, and every byte beyond it, belong to words; capitals become small.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: ``monotonically_increasing_id`` keeps the partition above this bit and the row below it.
_ROW_BITS = 33


def run_buckets(text: str, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(words, buckets of all runs of 1 to ``longest`` words) for each part of a text."""
    data = text.encode().translate(_WORD_BYTES)
    before: list[bytes] = []
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + CHUNK_BYTES)
        stop = len(data) if stop < 0 else stop
        words = before + data[start:stop].split()
        sums, found = list(map(crc32, words)), []
        for length in range(1, longest + 1):
            if length > 1:
                sums = [crc32(word, crc32(b" ", run)) for word, run in zip(words[length - 1 :], sums)]
            # A run counts in the part that holds its last word.
            found += sums[max(0, len(before) - length + 1) :]
        yield len(words) - len(before), np.array(found, np.int64) % buckets
        before = words[1 - longest :] if longest > 1 else []
        start = stop


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit ``i`` of all values as row ``i``, packed into 64-bit words."""
    rows = (values >> np.arange(bits)[:, None]) & 1
    packed = np.packbits(rows.astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class GainPlanes:
    """Signed whole numbers in bit planes, the highest of which counts negative."""

    def __init__(self, gains: np.ndarray):
        bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self.planes = bit_planes(gains, bits)
        self.values = [*(1 << i for i in range(bits - 1)), -1 << (bits - 1)]

    def total(self, counts: np.ndarray) -> int:
        """The sum of counts times gains."""
        planes = bit_planes(counts, int(counts.max(initial=0)).bit_length())
        ones = np.bitwise_count(planes[:, None] & self.planes).sum(axis=2, dtype=np.int64)
        return sum((value * n) << i for i, row in enumerate(ones.tolist()) for value, n in zip(self.values, row))


def count_buckets(texts: DataFrame, text_column: str, longest: int, buckets: int) -> np.ndarray:
    """Runs of all texts in each bucket; each task sends one row for each bucket it met."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in run_buckets(text.as_py() or "", longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "runs"])

    rows = texts.select(F.col(f"`{text_column}`")).mapInArrow(count, "bucket long, runs long")
    sums = rows.groupBy("bucket").agg(F.sum("runs").alias("runs")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[sums["bucket"]] = sums["runs"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, floored; one run is added to each bucket."""
    seen, wanted, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (seen + buckets) / ((s + 1) * (wanted + buckets))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ]
    )


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    longest: int = 2,
    buckets: int = BUCKETS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` instead of their text.

    ``percent`` of the documents with at least ``min_words`` words are drawn;
    they are ranked from 1, by falling score and then by id.  All others have
    no rank.  A null or empty text, or one without words, has no features and
    weight 0.  Rows that repeat an id count as documents of their own with the
    same noise; a null id is hashed as an empty text and comes first among
    equal scores.  With an empty target or corpus all buckets weigh alike.
    Columns of ``docs`` named like the new ones are replaced.
    """
    gains = GainPlanes(
        bucket_gains(count_buckets(docs, text_column, longest, buckets), count_buckets(target, text_column, longest, buckets))
    )

    def weigh(columns):
        for texts in columns:
            made = []
            for text in texts:
                words, counts = 0, np.zeros(buckets, np.int64)
                for more, found in run_buckets(text.as_py() or "", longest, buckets):
                    words += more
                    counts += np.bincount(found, minlength=buckets)
                runs = int(counts.sum())
                made.append((words, runs, gains.total(counts) // runs if runs else 0))
            yield [pa.array(column, pa.int64()) for column in (zip(*made) if made else ([], [], []))]

    weighed = add_text_columns(docs, text_column, "n_words long, n_features long, weight long", weigh)
    weighed = weighed.drop("score", "rank")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))

    # One sort over all documents, those long enough first.  A row's place is
    # its place in its partition, plus the rows of all partitions before.
    fits = F.col("n_words") >= min_words
    placed = scored.orderBy(fits.desc(), F.col("score").desc(), id_column).withColumn("_place", F.monotonically_increasing_id())
    placed = stage(placed, "ranked-documents")
    part = F.shiftright("_place", _ROW_BITS).alias("_part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("rows"), F.count_if(fits).alias("fitting"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "_part",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_before"),
        F.floor(F.sum("fitting").over(Window.partitionBy()) * percent / 100).alias("_drawn"),
    )
    rank = F.col("_before") + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    ranked = placed.withColumn("_part", part).join(F.broadcast(sizes), "_part")
    return ranked.withColumn("rank", F.when(rank <= F.col("_drawn"), rank)).drop("_place", "_part", "_before", "_drawn")


def draw_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that ``rank_documents`` draws, unchanged."""
    ranked = rank_documents(docs, target, id_column=id_column, **options)
    return docs.join(ranked.where("rank IS NOT NULL").select(id_column).distinct(), id_column, "left_semi")
