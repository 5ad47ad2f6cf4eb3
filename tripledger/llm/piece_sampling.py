"""Sampled segmentations into the pieces of a SentencePiece model, and back.

The ways to write a text with pieces form a lattice.  Forward filtering sums
the weight of all ways up to each place; backward sampling then draws one way
from the end, each with its exact probability.  No piece runs from one word
into the white space after it, so the lattice splits into units (white space
and the word after it): each distinct unit is filtered once, and all its
places draw their own way.  The draws depend only on the seed, the row's key
and the place, so every run and every partitioning gives the same pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.word_hashes import Words, hash_bytes, mix, read_words

_SPACE_MARK = "▁"
#: Characters without a piece are written as bytes; in a lattice, byte b is this code point plus b.
_BYTE_POINTS = 0x10FF00
_FILTER_BITS = 22
#: Piece weights follow Zipf's law over the model's ranks, shifted by this much.
_ZIPF_SHIFT = 10
#: Bytes of text whose lattice is held at a time; longer texts are held whole.
LATTICE_BYTES = 1 << 20


def _extend(codes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Hashes of strings, each longer by one code point."""
    return (codes ^ (points.astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15) ^ (codes >> np.uint64(29))


class PieceLattice:
    """Pieces of a model as hashed code points, with log weights and their bytes."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        names, ids, self.bytes = [], [], [b""] * self.size
        for i in range(self.size):
            if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                continue
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[i], piece = bytes([value]), chr(_BYTE_POINTS + value)
            else:
                piece = piece.replace(_SPACE_MARK, " ")
                self.bytes[i] = piece.encode()
            names.append(piece)
            ids.append(i)
        self.longest = max(map(len, names))
        known = "".join(re.escape(x) for x in names if len(x) == 1 and ord(x) < _BYTE_POINTS)
        self.no_piece = re.compile(f"[^{known}]")
        found: dict[int, int] = {}
        for piece, i in zip(names, ids, strict=True):
            code = np.zeros(1, np.uint64)
            for point in piece:
                code = _extend(code, np.array([ord(point)]))
            found[int(code[0])] = i
        self.hashes = np.array(sorted(found), np.uint64)
        self.ids = np.array([found[code] for code in sorted(found)], np.int32)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.plain = not self.no_piece.search("".join(map(chr, range(0x20, 0x7F))))
        weights = 1 / (np.arange(self.size) + _ZIPF_SHIFT)
        self.log_weights = np.log(weights / weights.sum())

    def _spell(self, unit: str) -> str:
        """The unit with every character that has no piece as the code points of its bytes."""
        return self.no_piece.sub(lambda m: "".join(chr(_BYTE_POINTS + b) for b in m[0].encode()), unit)

    def filter(self, units: list[str], smoothing: float) -> tuple[np.ndarray, ...]:
        """Forward filtering of all units at once.

        Returns the state at each unit's end and, by state, the edges that end
        there: (state + cumulated probability, state at the start, piece).
        Each unit has one state more than code points, the first without edges.
        """
        units = [u if self.plain and u.isascii() and u.isprintable() else self._spell(u) for u in units]
        points = np.frombuffer("".join(units).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, units), np.int32, len(units))
        ends = np.cumsum(lengths, dtype=np.int32)
        unit = np.repeat(np.arange(len(units), dtype=np.int32), lengths)
        at = np.arange(len(points), dtype=np.int32)
        left, codes = np.repeat(ends, lengths) - at, np.zeros(len(points), np.uint64)
        starts, pieces, stops = [], [], []
        for size in range(1, self.longest + 1):
            if size > 1:
                keep = np.flatnonzero(left >= size)
                at, left, codes = at[keep], left[keep], codes[keep]
            codes = _extend(codes, points[at + (size - 1)])
            some = np.flatnonzero(self.maybe[codes >> np.uint64(64 - _FILTER_BITS)])
            place = np.minimum(np.searchsorted(self.hashes, codes[some]), len(self.hashes) - 1)
            match = self.hashes[place] == codes[some]
            starts.append(at[some[match]])
            pieces.append(self.ids[place[match]])
            stops.append(starts[-1] + np.int32(size))
        starts, pieces, stops = (np.concatenate(x) for x in (starts, pieces, stops))
        order = np.argsort(stops, kind="stable")
        starts, pieces, stops = starts[order], pieces[order], stops[order]
        of = unit[starts]
        begin, end, depth = starts + of, stops + of, stops - (ends - lengths)[of]
        weights = smoothing * self.log_weights[pieces]
        total = np.zeros(len(points) + len(units))
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable")
        steps = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
        for i, j in zip(steps[:-1], steps[1:], strict=True):
            edges = order[i:j]
            way, states = total[begin[edges]] + weights[edges], end[edges]
            heads = np.flatnonzero(np.concatenate([[True], states[1:] != states[:-1]]))
            top = np.maximum.reduceat(way, heads)
            share = np.exp(way - np.repeat(top, np.diff(np.append(heads, len(way)))))
            total[states[heads]] = top + np.log(np.add.reduceat(share, heads))
        chance = np.cumsum(np.exp(total[begin] + weights - total[end]))
        heads = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]])) if len(end) else end
        sizes = np.diff(np.append(heads, len(end)))
        before = np.repeat(np.concatenate([[0], chance])[heads], sizes)
        upto = np.minimum(chance - before, 1.0)
        upto[heads + sizes - 1] = 1.0
        return ends + np.arange(len(units)), end + upto, begin, pieces


@lru_cache(maxsize=2)
def load_lattice(path: str) -> PieceLattice:
    return PieceLattice(path)


def _sample(words: Words, keys: np.ndarray, lattice: PieceLattice, smoothing: float) -> tuple[np.ndarray, np.ndarray]:
    """(end of each text's ids, all ids in order)."""
    # Units end where words end; white space at the end of a text is a unit of its own.
    last = np.concatenate([[0], words.ends])[words.first[1:]]
    tail = words.offsets[1:][(words.offsets[1:] > np.where(words.first[1:] > words.first[:-1], last, words.offsets[:-1]))]
    ends = np.sort(np.concatenate([words.ends, tail]))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    text = np.searchsorted(words.offsets, ends, side="left") - 1
    first = np.concatenate([[True], text[1:] != text[:-1]]) if len(text) else np.zeros(0, bool)
    # A text's first unit has a space before it, so it differs from the same unit elsewhere.
    codes, kinds = pd.factorize(hash_bytes(words.data, starts, ends) ^ first.astype(np.uint64))
    example = np.empty(len(kinds), np.int64)
    example[codes[::-1]] = np.arange(len(codes))[::-1]
    data = words.data.tobytes()
    units = [" " * f + data[a:b].decode() for a, b, f in zip(starts[example].tolist(), ends[example].tolist(), first[example].tolist(), strict=True)]
    if not units:
        return np.zeros(words.texts, np.int64), np.zeros(0, np.int64)
    end_states, chances, begins, pieces = lattice.filter(units, smoothing)
    start_states = np.concatenate([[0], end_states[:-1] + 1])
    place = np.arange(len(text)) - np.searchsorted(text, text)
    draw = mix(keys[text] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    live = np.argsort(codes, kind="stable")  # equal units stand together, which keeps the look-ups near each other
    state, goal = end_states[codes[live]], start_states[codes[live]]
    taken, step = [], 0
    while len(live):
        luck = (mix(draw[live] + np.uint64(step)) >> np.uint64(11)) * 2.0**-53
        edge = np.searchsorted(chances, state + luck, side="right")
        taken.append((live, pieces[edge]))
        state = begins[edge]
        go = state != goal
        live, state, goal, step = live[go], state[go], goal[go], step + 1
    counts = np.zeros(len(codes), np.int64)
    for where, _ in taken:
        counts[where] += 1
    upto = np.cumsum(counts)
    ids = np.empty(upto[-1], np.int32)
    for step, (where, piece) in enumerate(taken):
        ids[upto[where] - 1 - step] = piece
    return np.concatenate([[0], upto])[np.searchsorted(text, np.arange(words.texts), side="right")], ids


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    seed: int = 0,
    smoothing: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per text: its id and ``piece_ids``, one sampled segmentation of the whole text.

    ``smoothing`` flattens the piece weights: towards 0 every segmentation is
    as likely as any other, and large values keep to the most likely one.  An
    empty text has no pieces and a null one a null list.  Rows with the same id
    and text get the same pieces.  Other columns are ignored.
    """

    def encode(batches) -> Iterator[pa.RecordBatch]:
        lattice = load_lattice(model_path)
        for batch in batches:
            keys = mix(batch.column(1).to_numpy().view(np.uint64))
            for row, words in read_words(batch.column(2), chunk_bytes=LATTICE_BYTES):
                upto, ids = _sample(words, keys[row : row + words.texts], lattice, smoothing)
                offsets = pa.array(np.concatenate([[0], upto]).astype(np.int32))
                missing = batch.column(2).slice(row, words.texts).is_null()
                found = pa.ListArray.from_arrays(offsets, pa.array(ids), mask=missing)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, words.texts), found], ["id", "piece_ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.lit(seed), F.col(id_column).cast("string")), F.col(text_column))
    return rows.mapInArrow(encode, f"id {kind}, piece_ids array<int>").withColumnRenamed("id", id_column)


def decode_pieces(rows: DataFrame, model_path: str, pieces_column: str = "piece_ids", text_column: str = "text") -> DataFrame:
    """``rows`` with the text that its pieces spell, exactly as it was encoded; null stays null."""

    def decode(batches) -> Iterator[pa.RecordBatch]:
        table = load_lattice(model_path).bytes
        for batch in batches:
            texts = [
                b"".join([table[i] for i in ids.values.to_numpy()])[1:].decode() if ids.is_valid else None
                for ids in batch.column(0)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(texts, pa.string())], ["row", "text"])

    others = [c for c in rows.columns if c != text_column]
    packed = rows.select(pieces_column, F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"))
    done = packed.mapInArrow(decode, f"row {packed.schema['row'].dataType.simpleString()}, text string")
    return done.select(*(F.col(f"row.`{c}`") for c in others), F.col("text").alias(text_column))
