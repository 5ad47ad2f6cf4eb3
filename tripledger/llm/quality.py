"""Text quality by hierarchical empirical Bayes.

A document classifier (naive Bayes over binned measures of the text) gives the
evidence of each document.  Sites give the prior: the share of good documents
of a host, shrunk towards the share of all documents, and that of a path,
shrunk towards its host.  How far sparse sites shrink is estimated from how
much sites differ.  All counts are grouped sums over every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.staging import stage
from tripledger.llm.word_hashes import read_words

_SHARES = (0.001, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
#: Measures of a text and the bounds between their bins.
MEASURES = {
    "words": (1, 3, 6, 12, 25, 50, 100, 300, 1000, 5000),
    "word_bytes": (2, 3, 4, 5, 6, 7, 8, 10, 15, 30),
    "capitals": _SHARES,
    "digits": _SHARES,
    "symbols": _SHARES,
    "distinct": _SHARES[4:],
    "repeats": _SHARES,
}

_CLASSES = np.zeros((3, 256), dtype=bool)
_CLASSES[0, ord("A") : ord("Z") + 1] = True
_CLASSES[1, ord("0") : ord("9") + 1] = True
_CLASSES[2, [b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?"]] = True


def _measure(column: pa.Array) -> Iterator[np.ndarray]:
    """One array per run of texts: a row per text, a bin per measure."""
    for _, words in read_words(column):
        n = np.diff(words.first)
        some = np.maximum(n, 1)
        letters = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        size = np.maximum(letters[words.first[1:]] - letters[words.first[:-1]], 1)
        shares = []
        for members in _CLASSES:
            # Places instead of running sums, which would take eight bytes for each byte of text.
            seen = np.searchsorted(np.flatnonzero(members[words.data]), words.offsets)
            shares.append(np.diff(seen) / size)
        distinct = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        again = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])
        repeats = np.concatenate([[0], np.cumsum(again[: len(words.hashes)])])
        values = [n, size / some, *shares, distinct / some, np.diff(repeats[words.first]) / some]
        yield np.stack([np.searchsorted(b, v, side="right") for b, v in zip(MEASURES.values(), values, strict=True)], axis=1)


def _bins(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros((0, len(MEASURES)), np.int64), *_measure(batch.column(1))]
        columns = np.concatenate(found).astype(np.int32).T
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["row", *MEASURES])


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    path_column: str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """One row per document: its id, ``evidence``, ``site_prior``, ``quality_score`` and ``accepted``.

    ``labels`` has the ids of some documents and ``quality`` (1 good, 0 bad);
    rows with another value are ignored.  ``evidence`` is the log odds of the
    text alone, ``site_prior`` the shrunk share of good documents of its path,
    and the score joins both.  A document is accepted from ``threshold`` on.
    A text that is null or has no words scores 0.  Null hosts and paths count
    as empty ones.  Without labels of both kinds, texts with words score by an
    even prior and no evidence.  Other columns are ignored.
    """
    row = F.struct(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(path_column).cast("string"), F.lit("")).alias("path"),
    )
    rows = docs.select(row.alias("row"), F.col(text_column).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{m} int" for m in MEASURES)
    measured = stage(rows.mapInArrow(_bins, schema).select("row.*", *MEASURES), "quality-measures")

    known = labels.where("quality IN (0, 1)").select(F.col(id_column).alias("id"), "quality").dropDuplicates(["id"])
    evidence, share = _learn(measured.where("words > 0").join(known, "id"))
    scored = measured.select("id", "host", "path", "words", evidence.alias("evidence"))
    scored = scored.withColumn("good", _sigmoid(F.col("evidence") + math.log(share / (1 - share))))

    with_words = scored.where("words > 0")
    hosts = with_words.groupBy("host").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    hosts = _shrunk(hosts.withColumn("prior", F.lit(share))).select("host", F.col("rate").alias("prior"))
    paths = with_words.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    paths = _shrunk(paths.join(hosts, "host")).select("host", "path", F.col("rate").alias("site_prior"))
    score = F.when(F.col("words") > 0, _sigmoid(F.col("evidence") + _logit(F.col("site_prior")))).otherwise(0.0)
    return (
        scored.join(paths, ["host", "path"], "left")
        .withColumn("quality_score", score)
        .select(
            F.col("id").alias(id_column), "evidence", "site_prior", "quality_score",
            (F.col("quality_score") >= threshold).alias("accepted"),
        )
    )


def _learn(labelled: DataFrame) -> tuple[Column, float]:
    """Log odds of a text by its bins, and the share of good documents.

    The counts are one row per measure and bin, however many labels there are.
    """
    pairs = F.explode(F.map_from_arrays(F.array(*map(F.lit, MEASURES)), F.array(*MEASURES))).alias("measure", "bin")
    counts = labelled.select("quality", pairs).groupBy("measure", "bin").agg(
        F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")
    ).collect()
    good, bad = (sum(r[k] for r in counts) / len(MEASURES) for k in ("good", "bad"))
    if not good or not bad:
        return F.lit(0.0), 0.5
    odds = F.lit(0.0)
    for name, bounds in MEASURES.items():
        seen = {r["bin"]: r for r in counts if r["measure"] == name}
        bins = len(bounds) + 1
        values = []
        for i in range(bins):
            g, b = (seen[i]["good"], seen[i]["bad"]) if i in seen else (0, 0)
            values.append(F.lit(math.log((g + 1) / (good + bins)) - math.log((b + 1) / (bad + bins))))
        odds = odds + F.get(F.array(*values), F.col(name))
    return odds, good / (good + bad)


def _shrunk(groups: DataFrame) -> DataFrame:
    """Adds ``rate``: the groups' shares of good documents, shrunk towards ``prior``.

    The weight of the prior, in documents, is the one that explains by how
    much the groups' shares differ beyond chance (method of moments).
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    total, apart, chance = groups.agg(
        F.sum("n"), F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2)), F.sum(noise)
    ).first()
    between = ((apart or 0) - (chance or 0)) / (total or 1)
    spread = groups.agg(F.sum(F.col("n") * noise)).first()[0] or 0
    weight = min(max(spread / (total or 1) / between - 1, 1.0), 1e6) if between > 0 else 1e6
    rate = (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)
    return groups.withColumn("rate", F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6)))
