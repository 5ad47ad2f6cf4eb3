"""Phrases whose words occur together more often than apart.

Phrases are counted by dynamic itemset counting.  The texts lie in a few
shards that are scanned in turn, over and over.  A phrase of one word counts
from the first scan on; a longer one starts to count at the next scan once its
first words and its last words have both reached the least count, and stops
after one full cycle, when it has seen every shard.  So long phrases start
while short ones are still being counted, and phrases that cannot be frequent
are hardly ever counted.

What counts from which scan on is kept in a table of fixed size that is
addressed by a hash.  Phrases that share a place only make more phrases count:
whole counts and results do not depend on it.

While scans go on, phrases are known by 64-bit hashes, so that only numbers are
shuffled.  A last scan counts the words of those phrases whose hash was found
often enough, so phrases with the same hash do not blur the result either.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.staging import stage
from tripledger.llm.word_hashes import mix
from tripledger.session import work_dir

SHARDS = 4
#: Places of the activation table, one byte each.
PLACES = 1 << 24
#: Places of the bit map that tells which phrases the last scan counts (16 MB).
FREQUENT_BITS = 1 << 27
#: Bytes of text whose words are held at a time.
CHUNK_BYTES = 4 << 20

NEVER = 255
_STOPS = b".,;:!?\n\x0b\x0c\r"
_STOP = re.compile(f"[{_STOPS.decode()}]")
_BREAK = b"\n"
#: Small letters, one sign for the end of a piece, and one kind of space between words.
_SIGNS = bytes.maketrans(_STOPS + b"\t", _BREAK * len(_STOPS) + b" ")
_LOWER = bytes(range(256)).lower()
_HASH_COUNTS = "phrase long, words int, since int, found long"
_COUNTS = "lang string, phrase string, words int, found long"


@dataclass
class WordRow:
    """The words of some texts in a row: codes into ``names``, pieces kept apart by code 0."""

    codes: np.ndarray
    names: list[bytes]


def read_row(texts: list[str]) -> WordRow:
    """Small letters, split into pieces at stops and line ends, and into words at spaces and tabs."""
    data = "\n".join(texts).encode().translate(_LOWER).translate(_SIGNS).replace(_BREAK, b" \n ")
    # The break comes first and the empty word second, so these are their codes.
    words = pc.split_pattern(pa.array([b"\n  " + data + b" \n"], pa.large_binary()), " ").flatten().dictionary_encode()
    row = words.indices.to_numpy().astype(np.int64)
    return WordRow(row[row != 1], words.dictionary.to_pylist())


def place(hashes: np.ndarray, places: int) -> np.ndarray:
    return hashes.view(np.int64) % places


def longer_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words)


def word_hashes(lang: str, names: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.array([xxhash.xxh3_64_intdigest(name, seed) for name in names], np.uint64)


def phrase_hashes(row: WordRow, lang: str, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words, hashes, whether inside one piece) of the phrases that start at each place, by length."""
    each = word_hashes(lang, row.names)[row.codes]
    hashes, inside = each, row.codes != 0
    yield 1, hashes, inside
    for length in range(2, longest + 1):
        inside = inside[:-1] & (row.codes[length - 1 :] != 0)
        hashes = longer_hashes(hashes[:-1], each[length - 1 :])
        yield length, hashes, inside


def count_hashes(row: WordRow, lang: str, since: np.ndarray, scan: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the hashes of the phrases that are being counted in this scan.

    ``since`` holds the first scan of each place in the activation table.
    """
    begins = np.zeros(len(row.codes), np.uint8)
    for length, hashes, inside in phrase_hashes(row, lang, longest):
        if length > 1:
            begins = np.maximum(first[:-1], first[1:])
        if length < longest:
            first = since[place(hashes, len(since))]
        for begin in range(max(0, scan - shards + 1), scan + 1):
            keys, kinds = pd.factorize(hashes[inside & (begins == begin)])
            if len(kinds):
                n = len(kinds)
                columns = [kinds.view(np.int64), np.full(n, length, np.int32), np.full(n, begin, np.int32), np.bincount(keys)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["phrase", "words", "since", "found"])


def count_row(row: WordRow, lang: str, frequent: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases whose hashes are in the bit map ``frequent``, and of all words.

    Of the phrases that start at the same word only the longest is counted:
    the others are its first words.
    """
    codes, size = row.codes, len(row.names)
    names = pa.array(row.names, pa.binary()).cast(pa.string())

    def batch(phrases: pa.Array, length: int, found: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([lang] * len(found)), phrases, pa.array(np.full(len(found), length, np.int32)), pa.array(found)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "found"])

    yield batch(pa.array([None], pa.string()), 0, np.array([np.count_nonzero(codes)]))
    reach = np.zeros(len(codes), np.uint8)
    for length, hashes, inside in phrase_hashes(row, lang, longest):
        bit = place(hashes, 8 * len(frequent))
        reach[: len(bit)][inside & (frequent[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1)] = length
    for length in range(1, longest + 1):
        at = np.flatnonzero(reach == length)
        if not len(at):
            continue
        keys, kinds = pd.factorize(codes[at])
        for k in range(1, length):
            keys, kinds = pd.factorize(keys * size + codes[at + k])
        example = np.empty(len(kinds), np.int64)
        example[keys] = at
        parts = [names.take(pa.array(codes[example + k])) for k in range(length)]
        yield batch(pc.binary_join_element_wise(*parts, " "), length, np.bincount(keys))


def text_parts(text: str) -> Iterator[str]:
    """A text in parts of about ``CHUNK_BYTES``, cut only between pieces."""
    start = 0
    while len(text) - start > CHUNK_BYTES:
        stop = _STOP.search(text, start + CHUNK_BYTES)
        if stop is None:
            break
        yield text[start : stop.end()]
        start = stop.end()
    yield text[start:]


def encode_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Word rows of all texts, dealt over ``shards`` shards and written once for all scans."""

    def encode(batches):
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                held, size = [], 0
                parts = (p for text in batch.column(1).filter(pc.equal(langs, lang)) for p in text_parts(text.as_py()))
                for part in chain(parts, [None]):
                    if held and (part is None or size + len(part) > CHUNK_BYTES):
                        row = read_row(held)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang]), pa.array([b" ".join(row.names)]), pa.array([row.codes.astype("<i4").tobytes()])],
                            ["lang", "names", "codes"],
                        )
                        held, size = [], 0
                    if part is not None:
                        held.append(part)
                        size += len(part)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.mapInArrow(encode, "lang string, names binary, codes binary")
    shard = (F.spark_partition_id() + F.monotonically_increasing_id()) % shards
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "phrase-shards")
    rows.withColumn("shard", shard.cast("int")).write.partitionBy("shard").parquet(path)
    return spark.read.schema("lang string, names binary, codes binary, shard int").parquet(path)


def count_rows(rows: DataFrame, count: Callable[[WordRow, str], Iterator[pa.RecordBatch]], columns: str) -> DataFrame:
    """Partial counts that ``count`` gives for each word row and its language."""

    def run(batches):
        for batch in batches:
            for lang, names, codes in zip(*batch.columns):
                row = WordRow(np.frombuffer(codes.as_py(), "<i4").astype(np.int64), names.as_py().split(b" "))
                yield from count(row, lang.as_py())

    return rows.select("lang", "names", "codes").mapInArrow(run, columns)


def bit_map(phrases: DataFrame, places: int) -> np.ndarray:
    """Bit map, in bytes, of the places of hashed ``phrases``.

    Spark joins the places into bit maps, so what is collected is bounded by
    the size of the table.
    """
    at = phrases.select(F.pmod("phrase", F.lit(places)).alias("place"))
    parts = at.groupBy(F.shiftright("place", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND(32767)).alias("bits")
    )
    table = np.zeros((-(-places // 32768), 4096), np.uint8)
    # In one job: an iterator would start one for each partition.
    for row in parts.collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def activate(frequent: DataFrame, since: np.ndarray, scan: int) -> bool:
    """Let phrases that hold two of the ``frequent`` ones count from ``scan`` on; whether any are new."""
    found = np.unpackbits(bit_map(frequent, len(since)), bitorder="little")[: len(since)] == 1
    new = found & (since == NEVER)
    since[new] = scan
    return bool(new.any())


def count_phrases(docs: DataFrame, least: int, longest: int, shards: int = SHARDS, places: int = PLACES) -> DataFrame:
    """(lang, phrase, words, found) of all phrases found at least ``least`` times.

    A null phrase of 0 words holds the number of all words of the language.
    """
    if longest * shards >= NEVER:
        raise ValueError("too many shards for phrases of this length")
    context, rows = docs.sparkSession.sparkContext, encode_shards(docs, shards)
    since = np.full(places, NEVER, np.uint8)
    counting, complete, scan, latest = None, [], 0, 0
    while scan < latest + shards:
        table = context.broadcast(since)

        def count(row, lang, table=table, scan=scan):
            return count_hashes(row, lang, table.value, scan, shards, longest)

        found = count_rows(rows.where(F.col("shard") == scan % shards), count, _HASH_COUNTS)
        if counting is not None:
            found = found.unionByName(counting)
        sums = found.groupBy("phrase", "words", "since").agg(F.sum("found").alias("found"))
        # After its full cycle, a phrase is not counted on, and below the least count it is dropped.
        goes_on, often = F.col("since") + shards > scan + 1, F.col("found") >= least
        sums = stage(sums.where(goes_on | often), "phrase-hashes")
        # Each table is a file of PLACES bytes on every machine; none is read again.
        table.destroy()
        counting = sums.where(goes_on)
        complete.append(sums.where(~goes_on).select("phrase"))
        scan += 1
        if activate(sums.where(often & (F.col("words") < longest)), since, scan):
            latest = scan
    frequent = context.broadcast(bit_map(reduce(DataFrame.unionByName, complete), FREQUENT_BITS))
    found = count_rows(rows, lambda row, lang: count_row(row, lang, frequent.value, longest), _COUNTS)
    sums = found.groupBy("lang", "phrase", "words").agg(F.sum("found").alias("found"))
    # A phrase is found wherever it is the first words of one that was counted.
    starts = sums.select("lang", "phrase", "found", F.explode(F.expr("sequence(least(words, 1), words)")).alias("words"))
    starts = starts.withColumn("phrase", F.expr("substring_index(phrase, ' ', words)"))
    sums = starts.groupBy("lang", "phrase", "words").agg(F.sum("found").alias("found"))
    counts = stage(sums.where((F.col("words") == 0) | (F.col("found") >= least)), "phrase-counts")
    frequent.destroy()
    return counts


def find_collocations(
    docs: DataFrame,
    least: int = 30,
    longest: int = 4,
    top: int = 2000,
    covered: int = 80,
    shards: int = SHARDS,
    places: int = PLACES,
) -> DataFrame:
    """Each language's phrases of 2 to ``longest`` words with the highest scores.

    ``docs`` has ``text`` and ``lang``; further columns are not read.  A phrase
    found ``a`` times (``least`` at the fewest) is cut into its first ``k``
    words and the rest, found ``l`` and ``r`` times.  Its score is the lowest
    over all cuts of two million times ``a / (l + r)``, floored; of equal cuts
    the first counts.  A phrase goes if a longer one that holds it is found at
    least ``covered`` % as often.  ``n`` counts the language's words.

    A null language is ``und``; null and empty texts have no words; repeated
    rows count each time.  Without frequent phrases the result is empty.
    """
    counts = count_phrases(docs, least, longest, shards, places)
    language = counts.where("words = 0").select("lang", F.col("found").alias("n"))
    known = counts.where("words > 0").select("lang", "phrase", "found")
    phrases = counts.where("words > 1").withColumn("list", F.split("phrase", " "))

    inner = """flatten(transform(sequence(2, words - 1), n ->
        transform(sequence(1, words - n + 1), i -> concat_ws(' ', slice(list, i, n)))))"""
    longer = (
        phrases.where("words > 2")
        .select("lang", F.explode(F.expr(inner)).alias("phrase"), "found")
        .groupBy("lang", "phrase")
        .agg(F.max("found").alias("longer"))
    )
    cuts = phrases.select("lang", "phrase", "words", "list", F.explode(F.expr("sequence(1, words - 1)")).alias("k"), F.col("found").alias("a"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.expr("concat_ws(' ', slice(list, 1, k))").alias("first"),
        F.expr("concat_ws(' ', slice(list, k + 1, words - k))").alias("rest"),
    )
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("found").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("found").alias("r")), ["lang", "rest"])
    # Decimals, because the products may pass 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(20, 0)) div (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    is_covered = F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(a AS DECIMAL(20, 0)) * {covered}")
    left = lowest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(is_covered, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(language), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
