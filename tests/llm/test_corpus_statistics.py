"""Token transducer, importance resampling and phrase mining against plain answers.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tripledger.llm import byte_bpe, collocations, embedding_dedup, html_extraction, importance_resampling, language_id
from tripledger.llm.word_hashes import read_words

ODD_TEXTS = [None, "", " \n\t ", "One", "Two,  words\n", "日本語 ▁ \x00 🙂 é", "x " * 300, "<|endoftext|> it's ODD \x0b\n end ", "a" * 5000]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    ranks = byte_bpe.load_encoder(ranks_path).ranks
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang): random texts with phrases that repeat, copies, and odd texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 4))) for _ in range(40)]
    phrases = [" ".join(draw.choices(words, k=n)) for n in (2, 3, 4, 4, 5)]
    texts = []
    for _ in range(150):
        parts = draw.choices(words + phrases * 3, k=draw.randint(5, 40))
        texts.append("".join(part + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for part in parts))
    texts += texts[:20] + [t.upper() for t in texts[:10]] + ODD_TEXTS
    return [(i, t, draw.choice(["en", "en", "fr", None])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], "doc_id long, text string, lang string, N_tokens int, rank string, row string").repartition(3)


def test_transducer_gives_the_merged_ids(ranks_path, library):
    encoder = byte_bpe.load_encoder(ranks_path)
    draw = random.Random(1)
    for _ in range(3000):
        letters = draw.choice(["ab", "aA b\n", "-=_ ", "  \t\n", "éß日本 a", "0123 .", "theringand ", "'srelld "])
        text = "".join(draw.choices(letters, k=draw.choice([1, 3, 10, 60])))
        assert encoder.encode(text).tolist() == library.encode_ordinary(text), text


def test_long_runs_and_a_full_state_table(ranks_path, library):
    small = byte_bpe.BytePairEncoder(byte_bpe.load_encoder(ranks_path).ranks, max_states=50)
    for text in ["a" * 100_000, " " * 100_000 + "x", "abc" * 50_000, "The other thing. " * 100]:
        assert small.encode(text).tolist() == library.encode_ordinary(text)


def test_each_token_is_merged_once(ranks_path, library, monkeypatch):
    encoder = byte_bpe.BytePairEncoder(byte_bpe.load_encoder(ranks_path).ranks)
    merged, merge = Counter(), encoder._merges
    monkeypatch.setattr(encoder, "_merges", lambda token: merged.update([token]) or merge(token))
    draw = random.Random(4)
    tokens = draw.sample([t for t in encoder.tokens if t.isalpha()], 150)
    for left in tokens:
        for right in tokens:
            expected = library.encode_ordinary((left + right).decode()) == [encoder.ranks[left], encoder.ranks[right]]
            assert encoder.stays(left, right) == expected, (left, right)
    assert set(merged.values()) == {1}


def test_decoding_joins_characters_across_blocks(ranks_path):
    encoder = byte_bpe.load_encoder(ranks_path)
    text = "日本語 🙂 and more é" * 5
    ids = np.array(encoder.encode(text))
    for size in (1, 2, 7):
        assert "".join(encoder.decode(ids[at : at + size] for at in range(0, len(ids), size))) == text
    cut = np.array(encoder.encode("🙂"))[:1]
    assert "".join(encoder.decode([cut])) == "�"


def test_encoded_table(docs, rows, ranks_path, library):
    encoded = byte_bpe.encode_texts(docs, ranks_path)
    assert encoded.columns == ["doc_id", "lang", "rank", "row", "n_tokens", "token_ids"]
    ids = {r.doc_id: (r.n_tokens, np.frombuffer(r.token_ids, "<u4").tolist()) for r in encoded.collect()}
    expected = {i: library.encode_ordinary(t or "") for i, t, _ in rows}
    assert ids == {i: (len(e), e) for i, e in expected.items()}
    assert {r.doc_id: r.text for r in byte_bpe.decode_texts(encoded, ranks_path).collect()} == {i: t or "" for i, t, _ in rows}


def plain_runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


@pytest.mark.parametrize("chunk", [5, 1 << 20])
def test_weights_scores_and_ranks(spark, docs, rows, chunk, monkeypatch):
    monkeypatch.setattr(importance_resampling, "CHUNK_BYTES", chunk)
    target_texts = [rows[5][1], "some words and words", None]
    target = spark.createDataFrame([(t,) for t in target_texts], "text string")
    runs = {i: plain_runs(t) for i, t, _ in rows}
    seen = Counter(b for _, found in runs.values() for b in found)
    wanted = Counter(b for t in target_texts for b in plain_runs(t)[1])
    s, t = seen.total() + 10_000, wanted.total() + 10_000
    expected = {}
    for i, (words, found) in runs.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((seen[b] + 1) * t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    fitting = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][3], i))
    rank = {i: n + 1 for n, i in enumerate(fitting[: len(fitting) * 25 // 100])}
    ranked = importance_resampling.rank_documents(docs, target)
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r.rank) for r in ranked.collect()} == {
        i: (*e, rank.get(i)) for i, e in expected.items()
    }
    drawn = importance_resampling.draw_documents(docs, target)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == set(rank)


def test_bit_planes_add_up():
    draw = np.random.default_rng(2)
    gains, counts = draw.integers(-9000, 9000, 1000), draw.integers(0, 1 << 20, 1000)
    assert importance_resampling.GainPlanes(gains).total(counts) == int((gains * counts).sum())
    assert importance_resampling.GainPlanes(gains).total(np.zeros(1000, np.int64)) == 0


def plain_collocations(rows, least, longest, top):
    found, words = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            row = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(row)
            for n in range(1, longest + 1):
                found.update((lang or "und", *row[i : i + n]) for i in range(len(row) - n + 1))
    candidates = {p: a for p, a in found.items() if len(p) > 2 and a >= least}
    inner = Counter()
    for p, a in candidates.items():
        for n in range(2, len(p) - 1):
            for i in range(1, len(p) - n + 1):
                inner[(p[0], *p[i : i + n])] = max(inner[(p[0], *p[i : i + n])], a)
    result = {}
    for p, a in candidates.items():
        if 100 * inner[p] >= 80 * a:
            continue
        cuts = [(2_000_000 * a // (found[p[: k + 1]] + found[(p[0], *p[k + 1 :])]), k) for k in range(1, len(p) - 1)]
        score, k = min(cuts)
        result.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), found[p[: k + 1]], found[(p[0], *p[k + 1 :])]))
    return {
        (lang, i + 1, phrase.decode(), -a, l, r, words[lang], -score)
        for lang, found in result.items()
        for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top])
    }


@pytest.mark.parametrize("shards, places, chunk, top", [(3, 1 << 24, 1 << 22, 2000), (4, 1, 100, 15), (1, 64, 1000, 2000)])
def test_collocations_equal_a_plain_count(docs, rows, shards, places, chunk, top, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", chunk)
    expected = plain_collocations(rows, 8, 4, top)
    assert len(expected) > 20
    found = collocations.find_collocations(docs, least=8, top=top, shards=shards, places=places)
    assert {tuple(r) for r in found.collect()} == expected


def test_only_the_last_scan_sends_words(docs, rows, monkeypatch):
    monkeypatch.setattr(collocations, "FREQUENT_BITS", 1 << 15)
    staged, stage = [], collocations.stage
    monkeypatch.setattr(collocations, "stage", lambda df, name: staged.append(df.dtypes) or stage(df, name))
    assert {tuple(r) for r in collocations.find_collocations(docs, least=8).collect()} == plain_collocations(rows, 8, 4, 2000)
    assert len(staged) > 4 and all(kind != "string" for table in staged[:-1] for _, kind in table)


def test_each_word_starts_one_counted_phrase():
    row = collocations.read_row(["one two three four. one two three four five\nsix"])
    batches = collocations.count_row(row, "en", np.full(1 << 10, 255, np.uint8), 4)
    found = {(r["phrase"], r["found"]) for batch in batches for r in batch.to_pylist()}
    longest = {("one two three four", 2), ("two three four five", 1), ("two three four", 1), ("three four five", 1)}
    assert found == longest | {("three four", 1), ("four five", 1), ("four", 1), ("five", 1), ("six", 1), (None, 10)}


def test_words_of_many_texts_take_little_memory():
    column = pa.array([f"a few short words of text {n} " * 40 for n in range(6000)])
    tracemalloc.start()
    try:
        windows = sum(len(words.windows(5)[0]) for _, words in read_words(column))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert windows == 6000 * (7 * 40 - 4)
    assert peak < 60 << 20


def test_bit_map_is_read_in_few_jobs(spark):
    context, coalesce = spark.sparkContext, "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    context.setJobGroup("bit-map", "")
    try:
        table = collocations.bit_map(spark.createDataFrame([(n,) for n in (0, 9, -1, 99_999)], "phrase long"), 1 << 17)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(coalesce, before)
    assert np.flatnonzero(np.unpackbits(table, bitorder="little")).tolist() == [0, 9, 99_999, (1 << 17) - 1]
    assert len(context.statusTracker().getJobIdsForGroup("bit-map")) < 5


def test_tables_of_past_scans_leave_no_files(spark, docs):
    def large_files():
        return {f.path for f in os.scandir(spark.sparkContext._temp_dir) if f.is_file() and f.stat().st_size >= collocations.PLACES}

    before = large_files()
    assert collocations.find_collocations(docs, least=8).count()
    assert large_files() <= before


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><p title=don't>One</p><p>Two</p><p>Three's</p></article>", "One\n\nTwo\n\nThree's"),
        ('<article><p class="x"">Two</p><p>Next</p></article>', "Two\n\nNext"),
        ('<article><p>We <em class="alert">never</em> lose <span class="search-term">words</span>.</p></article>', "We never lose words."),
        ('<article><p>Text</p><p><span class="share">Share this</span></p></article>', "Text"),
        ('<p>a</p><p title="never closed>b</p><p>c</p>', "a\n\nb\n\nc"),
        ("<p>1 < 2</p><!-- <p>no</p> --><p>x = y > z</p><p", "1 < 2\n\nx = y > z"),
    ],
)
def test_markup_that_is_not_tidy(page, text):
    assert html_extraction.main_text(html_extraction.read_blocks(page), []) == text


def test_broken_pages_take_no_longer_than_others():
    start = time.process_time()
    for part in ["<b title='x ", '<b title="x> ', "<p>", "<i x=", "<", "</b", "<!--", "<script>", "<div>a"]:
        html_extraction.read_blocks("<p>Hello</p>" + part * 20_001)
    assert time.process_time() - start < 10


def test_vectors_just_below_and_above_the_threshold(spark):
    def turned(cosine):
        return [cosine, math.sqrt(1 - cosine * cosine), 0.0, 0.0]

    rows = [(1, [1.0, 0.0, 0.0, 0.0]), (2, turned(0.949999995))]
    rows += [(3, [0.0, 0.0, 1.0, 0.0]), (4, [0.0, 0.0, *turned(0.950000005)[:2]])]
    groups = embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), threshold=0.95)
    assert {r.vec_id: (r.n_links, r.component_id) for r in groups.collect()} == {1: (0, 1), 2: (0, 2), 3: (1, 3), 4: (1, 3)}


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "½ ② ² 12 _"), (2, "some more words"), (3, None)], "doc_id long, text string")
    found = language_id.identify_language(docs, {"en": b"some words and more words", "fr": b"des mots et encore des mots"})
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "und", 2: "en", 3: "und"}


def test_empty_tables(spark, docs, ranks_path):
    none = docs.limit(0)
    assert byte_bpe.encode_texts(none, ranks_path).count() == 0
    assert importance_resampling.rank_documents(none, none).count() == 0
    assert collocations.find_collocations(none).count() == 0
