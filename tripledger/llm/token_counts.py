"""Token counts of whole texts under a byte-level BPE vocabulary.

Ordinary texts are encoded in one go.  A huge text is encoded in overlapping
chunks, so memory stays bounded; neighbouring chunks are spliced at a token
boundary that both have and that no context can move.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The vocabulary's published split pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

CHUNK_CHARS = 1 << 18
OVERLAP_CHARS = 1 << 10

#: Places where the split pattern always ends a piece, whatever surrounds them: before a
#: single space between words, and between a letter or digit and a punctuation mark.
STABLE = re.compile(r"(?<=\S) (?=\S)|(?<=[^\W_])(?=[,.;:!?，。；：！？、])")


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the length in bytes of each of its tokens."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: max(ranks.values()) + 1}
    lengths = np.zeros(len(ranks) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    lengths[special[END_OF_TEXT]] = len(END_OF_TEXT)
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return encoding, lengths


def count_text(text: str, encoding: tiktoken.Encoding, lengths: np.ndarray, chunk: int, overlap: int) -> int:
    """Tokens of one text; the end-of-text string counts as its one special token.

    Each chunk reaches ``overlap`` characters into the next.  The splice is the
    first stable boundary of the overlap where both chunks end a token; without
    one the overlap doubles, at most up to the end of the text.
    """
    encode = partial(encoding.encode, allowed_special="all")
    if len(text) <= chunk + overlap:
        return len(encode(text))

    def ends(start: int, stop: int) -> np.ndarray:
        return np.cumsum(lengths[encode(text[start:stop])])

    total, start, skipped = 0, 0, 0
    while True:
        reach, splice = overlap, None
        next_start = start + chunk
        while next_start < len(text) and splice is None:
            stop = min(next_start + reach, len(text))
            here, there = ends(start, stop), ends(next_start, stop)
            before = len(text[start:next_start].encode())
            for found in STABLE.finditer(text, next_start + 1, stop - 1):
                at = len(text[next_start : found.start()].encode())
                i, j = np.searchsorted(here, before + at), np.searchsorted(there, at)
                if i < len(here) and j < len(there) and here[i] == before + at and there[j] == at:
                    splice = int(i) + 1, int(j) + 1
                    break
            if splice is None and stop == len(text):
                return total + len(here) - skipped
            reach *= 2
        if splice is None:
            return total + len(encode(text[start:])) - skipped
        total += splice[0] - skipped
        start, skipped = next_start, splice[1]


def count_tokens(
    docs: DataFrame,
    ranks_path: str,
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """``docs`` without its text, with ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts are those of the whole text, without begin or end tokens; null and
    empty texts have 0 of both.  The new columns replace columns of the same
    names.  ``ranks_path`` names a rank file that every executor can open.
    """

    def count(batches):
        encoding, lengths = load_encoding(ranks_path)
        for batch in batches:
            counts = [count_text(t.as_py() or "", encoding, lengths, chunk_chars, overlap_chars) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(counts, pa.int64())], ["row", "bytes", "tokens"])

    others = [c for c in docs.columns if c not in (text_column, "n_bytes", "n_tokens")]
    rows = docs.select(
        F.col(text_column).alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in others), F.lit(0).alias("_")).alias("row"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("bytes"),
    )
    done = rows.mapInArrow(count, f"row {rows.schema['row'].dataType.simpleString()}, bytes long, tokens long")
    return done.select(
        *(F.col(f"row.`{c}`") for c in others), F.col("bytes").alias("n_bytes"), F.col("tokens").alias("n_tokens")
    )
