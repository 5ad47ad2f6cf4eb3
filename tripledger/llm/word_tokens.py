"""Token ids of whole texts for BPE vocabularies that drop white space.

Such a tokenizer treats each word alone, so every distinct word of a run of
texts is encoded once and its ids are copied to all its places with numpy.
Words of plain Latin letters go through a byte-pair encoder built from the
same merges; any other word goes through the tokenizer itself.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from tripledger.llm.word_hashes import Words, read_words

_END = "\x00"
#: Encoded words a process remembers before it starts afresh.
KNOWN_WORDS = 1_500_000
#: Words holding any of these bytes go through the tokenizer itself.
_UNUSUAL = np.ones(256, dtype=bool)
_UNUSUAL[0x21:0x7F] = False
_UNUSUAL[0x80:0xC0] = False
_UNUSUAL[0xC3:0xC9] = False
_UNUSUAL[ord("<")] = True


def _byte_letters() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes words with the merges of a ``tokenizers`` file that marks word ends."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix, letters = spec["model"]["end_of_word_suffix"], _byte_letters()
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(f"({pattern})")
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            body, mark = (token[: -len(suffix)], b"\x00") if token.endswith(suffix) and token != suffix else (token, b"")
            ranks[bytes(letters[c] for c in body) + mark] = rank
        self.size = self.whole.get_vocab_size()
        self.space = ranks[b" "]
        self._forget()
        self.pairs = tiktoken.Encoding("words", pat_str=r"[^\x00 ]+\x00| ", mergeable_ranks=ranks, special_tokens={})

    def encode_words(self, words: list[bytes], unusual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each word, all ids in order)."""
        counts, ids = np.zeros(len(words), np.int64), [np.zeros(0, np.int64)] * 2
        usual = np.flatnonzero(~unusual)
        if len(usual):
            text = unicodedata.normalize("NFC", b" ".join([words[i] for i in usual]).decode()).lower()
            found = np.array(self.pairs.encode_ordinary(self.pieces.sub(r"\1" + _END, text)), np.int64)
            gaps = np.flatnonzero(found == self.space)
            counts[usual] = np.diff(np.concatenate([[-1], gaps, [len(found)]])) - 1
            ids[0] = found[found != self.space]
        odd = np.flatnonzero(unusual)
        if len(odd):
            encoded = [x.ids for x in self.whole.encode_batch_fast([words[i].decode() for i in odd], add_special_tokens=False)]
            counts[odd] = [len(x) for x in encoded]
            ids[1] = np.array([i for x in encoded for i in x], np.int64)
        out = np.empty(counts.sum(), np.int64)
        from_odd = np.repeat(unusual, counts)
        out[~from_odd], out[from_odd] = ids
        return counts, out

    def _learn(self, words: Words, hashes: np.ndarray, example: np.ndarray) -> None:
        """Encode words not met before; ``example`` is one place of each."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        data = words.data.tobytes()
        starts, ends = words.starts[example], words.ends[example]
        flagged = np.concatenate([[0], np.cumsum(_UNUSUAL[words.data], dtype=np.int32)])
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        counts, ids = self.encode_words([data[a:b] for a, b in spans], flagged[ends] > flagged[starts])
        opens = np.cumsum(counts) - counts + len(self.ids)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.opens = np.concatenate([self.opens, opens])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.opens, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        return at, self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, all ids in order)."""
        codes, kinds = pd.factorize(words.hashes)
        at, met = self._places(kinds)
        if not met.all():
            example = np.empty(len(kinds), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            if len(self.known) > KNOWN_WORDS:
                met[:] = False
            new = np.flatnonzero(~met)
            new = new[np.argsort(kinds[new])]
            self._learn(words, kinds[new], example[new])
            at, _ = self._places(kinds)
        opens, each = self.opens[at][codes], self.counts[at][codes]
        ends = np.cumsum(each)
        out = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(opens - ends + each, each)]
        return np.diff(np.concatenate([[0], ends])[words.first]), out


@lru_cache(maxsize=2)
def load_word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def encode_column(column: pa.Array, tokenizer: WordTokenizer) -> Iterator[np.ndarray]:
    """The ids of each text; null counts as empty."""
    for _, words in read_words(column, lower_ascii=True):
        counts, ids = tokenizer.encode(words)
        yield from np.split(ids, np.cumsum(counts)[:-1])
