"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

Merging is not done text by text.  The merges are compiled, as far as the
texts need them, into a deterministic machine that reads one byte a step and
hands out a token as soon as no following byte can change it.

Why this gives the same ids as merging: a row of tokens is the encoding of its
bytes exactly when every two neighbours, merged on their own, stay as they
are.  So each prefix has one last token, which the tokens before it decide,
and a state needs to know only the last token handed out and the bytes since.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tripledger.llm.text_rows import add_text_columns

#: The split pattern published with the rank files; no token crosses its matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: States and known pieces a process keeps before it starts afresh.
MAX_STATES = 300_000
#: Ids decoded at a time.
DECODE_BLOCK = 1 << 16


class State(dict):
    """Where the machine stands: byte read next -> (ids handed out, state after it).

    ``last`` is the token handed out before ``tail``, the bytes still
    undecided (empty where it no longer matters).  ``opens[i]`` is where the
    last token of the first ``i`` bytes of ``tail`` begins; None where that is
    before ``tail``.
    """

    __slots__ = ("encoder", "last", "opens", "tail")

    def __missing__(self, byte: int) -> tuple[tuple[int, ...], State]:
        self[byte] = step = self.encoder.step(self, byte)
        return step


class Pieces(dict):
    """Ids of pieces met before; any other piece goes through the machine."""

    def __init__(self, encoder: BytePairEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> tuple[int, ...]:
        self[piece] = ids = self.encoder.run(piece.encode())
        return ids


class BytePairEncoder:
    """Encodes with the ranks of a vocabulary in which every token's own bytes merge into it."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN, max_states: int = MAX_STATES):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self.prefixes = {token[:n] for token in ranks for n in range(1, len(token))}
        self.split = regex.compile(split_pattern)
        self.max_states = max_states
        self.merges: dict[bytes, list[tuple[int, bytes, bytes]]] = {}
        self.pieces = Pieces(self)
        self.states: dict[tuple, State] = {}
        self._restart()

    def _restart(self) -> None:
        for state in self.states.values():
            state.clear()  # States point at each other; without this they would stay in memory for long.
        self.states.clear()
        self.start = self._state(b"", b"", (0,))

    def _state(self, last: bytes, tail: bytes, opens: tuple[int | None, ...]) -> State:
        if tail and tail not in self.prefixes:
            last = b""
        state = self.states.get((last, tail))
        if state is None:
            state = self.states[last, tail] = State()
            state.encoder, state.last, state.tail, state.opens = self, last, tail, opens
        return state

    def _merges(self, token: bytes) -> list[tuple[int, bytes, bytes]]:
        """(rank of the next merge, first part, last part) at each step while the bytes of ``token`` merge."""
        parts, steps, none = [token[i : i + 1] for i in range(len(token))], [], len(self.tokens)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], none), i) for i in range(len(parts) - 1))
            if rank == none:
                raise ValueError(f"the bytes of {token!r} do not merge into it")
            steps.append((rank, self.tokens[self.ranks[parts[0]]], self.tokens[self.ranks[parts[-1]]]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        steps.append((none, token, token))
        self.merges[token] = steps
        return steps

    def stays(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of two neighbours gives just these two tokens.

        Each side merges as it does alone, the lower rank first, unless the
        parts that meet in the middle merge before.
        """
        if not left:
            return True
        ranks, none = self.ranks, len(self.tokens)
        if left + right in ranks:
            return False
        lefts = iter(self.merges.get(left) or self._merges(left))
        rights = iter(self.merges.get(right) or self._merges(right))
        (a, _, end), (b, start, _) = next(lefts), next(rights)
        while True:
            across = ranks.get(end + start, none)
            if across < a and across <= b:
                return False
            if a <= b:
                if a == none:
                    return True
                a, _, end = next(lefts)
            else:
                b, start, _ = next(rights)

    @staticmethod
    def _cuts(opens: tuple[int | None, ...], end: int) -> list[int]:
        """Token boundaries of the first ``end`` undecided bytes, 0 and ``end`` included."""
        cuts = [end]
        while cuts[-1]:
            cuts.append(opens[cuts[-1]])
        return cuts[::-1]

    def step(self, state: State, byte: int) -> tuple[tuple[int, ...], State]:
        """The ids that one more byte makes sure, and the state after it."""
        tail, opens, last = state.tail + bytes([byte]), state.opens, state.last
        end = len(tail)
        for start in range(max(0, end - self.longest), end):
            if opens[start] is None or tail[start:] not in self.ranks:
                continue
            before = tail[opens[start] : start] if start else last
            if self.stays(before, tail[start:]):
                break
        else:
            raise ValueError(f"the vocabulary has no encoding for {tail!r}")
        opens = (*opens, start)
        if tail in self.prefixes:
            return (), self._state(last, tail, opens)
        # A token can begin only where the bytes since are the start of one, so these paths are left.
        left = {i for i, o in enumerate(opens) if o is not None and (i == end or tail[i:] in self.prefixes)}
        while len(left) > 1:  # Follow the longest path back until all meet.
            longest = max(left)
            left.remove(longest)
            left.add(opens[longest])
        sure = left.pop()
        out = ()
        if sure:
            cuts = self._cuts(opens, sure)
            out = tuple(self.ranks[tail[a:b]] for a, b in zip(cuts, cuts[1:]))
            last, tail, before = tail[cuts[-2] : sure], tail[sure:], opens
            opens = [0]
            for o in before[sure + 1 :]:
                opens.append(o - sure if o is not None and o >= sure and opens[o - sure] is not None else None)
        return out, self._state(last, tail, tuple(opens))

    def run(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece, read byte by byte."""
        if len(self.states) > self.max_states:
            self._restart()
        ids, state = [], self.start
        for byte in piece:
            out, state = state[byte]
            if out:
                ids += out
        cuts = self._cuts(state.opens, len(state.tail))
        return (*ids, *[self.ranks[state.tail[a:b]] for a, b in zip(cuts, cuts[1:])])

    def encode(self, text: str) -> array:
        """The ids of one text, without special tokens."""
        ids = array("I")
        if len(self.pieces) > self.max_states:
            self.pieces.clear()
        ids.extend(chain.from_iterable(map(self.pieces.__getitem__, map(itemgetter(0), self.split.finditer(text)))))
        return ids

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of a stream of id blocks; a character may lie across blocks.

        Bytes that are no UTF-8 become U+FFFD.
        """
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for block in ids:
            yield reader.decode(b"".join([self.tokens[i] for i in block.tolist()]))
        yield reader.decode(b"", final=True)


@lru_cache(maxsize=2)
def load_encoder(ranks_path: str) -> BytePairEncoder:
    """The encoder of a rank file (a base64 token and its rank on each line)."""
    with open(ranks_path, "rb") as lines:
        return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_texts(docs: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit) instead of its text.

    Null and empty texts have no ids.  Special strings inside a text are
    ordinary text.  Other columns and repeated rows stay; columns named like
    the new ones are replaced.  Every executor must be able to open ``ranks_path``.
    """

    def encode(columns):
        encoder = load_encoder(ranks_path)
        for texts in columns:
            ids = [np.frombuffer(encoder.encode(t.as_py() or ""), np.uint32).astype("<u4", copy=False) for t in texts]
            yield [pa.array(map(len, ids), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())]

    return add_text_columns(docs, text_column, "n_tokens long, token_ids binary", encode)


def decode_texts(encoded: DataFrame, ranks_path: str, ids_column: str = "token_ids") -> DataFrame:
    """``encoded`` with the ``text`` of its ids instead of them; null ids give an empty text."""

    def decode(columns):
        encoder = load_encoder(ranks_path)
        for column in columns:
            texts = []
            for value in column:
                ids = np.frombuffer(value.as_py() or b"", "<u4")
                blocks = (ids[at : at + DECODE_BLOCK] for at in range(0, len(ids), DECODE_BLOCK))
                texts.append("".join(encoder.decode(blocks)))
            yield [pa.array(texts, pa.string())]

    return add_text_columns(encoded, ids_column, "text string", decode)
