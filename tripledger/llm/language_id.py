"""Language of whole texts by compression.

Each language has a dictionary of sample passages.  A text is compressed once
with each of them, block by block, so that the dictionary counts all along a
long text; the language whose dictionary gives the smallest output wins.  When
the next language comes close, the answer is marked as not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.staging import stage

#: Labelled texts sampled for each language, about, and characters taken from each.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 1000
#: Bytes of sample passages in a language's dictionary.
DICTIONARY_BYTES = 1 << 17
BLOCK_BYTES = 1 << 12
LEVEL = 3
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")
_LETTER = regex.compile(r"\p{L}")


def letters_only(text: str) -> bytes:
    """Lower-cased words, with one space for whatever lies between them."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode()


def learn_languages(
    docs: DataFrame, usable: Column | None = None, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> dict[str, bytes]:
    """Dictionary content of each language, from rows with text and language.

    ``usable`` limits the rows to learn from.  About ``SAMPLE_TEXTS`` rows are
    drawn for each language by a hash of their id, with a passage of at most
    ``SAMPLE_CHARS`` characters from a hashed place in each, so the result is
    of bounded size and the same on every run.
    """
    rows = docs.select(
        F.xxhash64(F.col(id_column).cast("string")).alias("draw"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"),
        (F.lit(True) if usable is None else usable).alias("usable"),
    ).where("usable AND lang IS NOT NULL AND text IS NOT NULL")
    # Written first, so that Spark broadcasts the few counts and texts stay where they are read.
    sizes = stage(rows.groupBy("lang").agg(F.count("*").alias("size")), "language-sizes")
    place = F.pmod("draw", F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    drawn = (
        rows.select("lang", "draw", F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("passage"))
        .join(sizes, "lang")
        .where(F.pmod(F.xxhash64("draw"), F.lit(1_000_000)) * F.col("size") < 1_000_000 * SAMPLE_TEXTS)
        .select("lang", "draw", "passage")
    )
    drawn = stage(drawn, "language-passages").orderBy("lang", "draw", "passage")
    passages: dict[str, list[bytes]] = {}
    for row in drawn.toLocalIterator():
        passages.setdefault(row["lang"], []).append(letters_only(row["passage"]))
    joined = {lang: b" ".join(found)[-DICTIONARY_BYTES:] for lang, found in passages.items()}
    return {lang: content for lang, content in joined.items() if len(content) >= 8}


def _packed_sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    return np.array([sum(len(packer.compress(block)) for block in blocks) for packer in compressors])


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text_column: str = "text", min_margin: float = 0.01
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_accepted``.

    The score, from 0 to 1, is the share of the runner-up's size that the best
    language saves, raised to the power 1/4 to spread small shares; with one
    language learned it is 1.  A text is accepted when the share is at least
    ``min_margin``.  Null texts and texts without a letter are ``und`` with
    score 0, as is every text when nothing was learned.  Equal sizes go to the
    first language by name.  The new columns replace columns of the same names.
    """
    names = sorted(dictionaries)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast([dictionaries[name] for name in names])

    def predict(batches) -> Iterator[pa.RecordBatch]:
        compressors = []
        for content in shared.value:
            prefix = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            prefix.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=prefix, level=LEVEL, write_content_size=False))
        for batch in batches:
            found = []
            for value in batch.column(0):
                text = value.as_py() or ""
                if not names or not _LETTER.search(text):
                    found.append((UNDETERMINED, 0.0, False))
                    continue
                sizes = _packed_sizes(letters_only(text), compressors)
                best = int(sizes.argmin())
                rest = np.delete(sizes, best)
                saved = 1 - sizes[best] / rest.min() if len(rest) else 1.0
                found.append((names[best], float(saved) ** 0.25, bool(saved >= min_margin)))
            columns = zip(*found, strict=True) if found else ([], [], [])
            kinds = (pa.string(), pa.float64(), pa.bool_())
            new = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *new], ["row", "pred", "score", "accepted"])

    new = {"lang_pred": "pred", "lang_score": "score", "lang_accepted": "accepted"}
    others = [c for c in docs.columns if c not in new]
    rows = docs.select(F.col(text_column).alias("text"), F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    done = rows.mapInArrow(predict, f"row {kind}, pred string, score double, accepted boolean")
    return done.select(*(F.col(f"row.`{c}`") for c in others), *(F.col(v).alias(k) for k, v in new.items()))
