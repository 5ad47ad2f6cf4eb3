"""Repeated ids, words with equal sums, long texts and vectors of several lengths, and the stages of the pipeline.

All texts, pages and vectors here are made up for the tests.
"""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tripledger.llm import embedding_dedup, html_extraction, ngram_jaccard, packing, quality, substring_dedup, token_counts


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def alike():
    """Two different words whose polynomial sums agree modulo 2**64."""
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    return ["".join(letters[s] for s in signs) for letters in ("ab", "ba")]


def test_words_with_equal_sums_get_their_own_ids(spark, alike):
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    docs = spark.createDataFrame([(i, word, "s") for i, word in enumerate(alike)], "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs.coalesce(1), tokenizer("word_bpe_49k.json"), window=1 << 16).collect()
    found = {p.doc_id: np.frombuffer(p.token_ids, "<u4").tolist() for p in pieces}
    assert found == {i: [*whole.encode(word, add_special_tokens=False).ids, 1] for i, word in enumerate(alike)}


def test_words_with_equal_sums_do_not_link(spark, alike):
    docs = spark.createDataFrame([*enumerate([*alike, alike[1].upper()])], "doc_id long, text string")
    groups = ngram_jaccard.near_duplicate_groups(docs, words=4, similarity=(85, 100)).collect()
    assert {r.doc_id: r.component_id for r in groups} == {0: 0, 1: 1, 2: 1}


def test_paths_between_different_words_are_found_out(spark):
    texts = [" ".join(f"{letter}{i}" for i in range(20)) for letter in "aab"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    none = spark.createDataFrame([], "id long")
    for doc, same in ((1, True), (2, False)):
        path = spark.createDataFrame([(doc, 0, 8, 0, 0)], "doc_id long, start long, edges long, source_id long, source_start long")
        assert substring_dedup._same_words(docs, path, none, "doc_id", "text", 13) == same


def test_rows_that_share_an_id_are_left_whole(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, passage), (2, passage), (2, "short"), (2, f"{'other ' * 3}{passage}"), (3, f"new {passage}")]
    cut = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text.strip(), r.n_removed) for r in cut.collect()) == sorted([*((i, t, 0) for i, t in rows[:4]), (3, "new", 40)])


@pytest.mark.parametrize("words, between", [("слово другое ещё", " "), ("one two three", " "), ("日本語 漢字 文章", "。"), ("κόσμος é ½", ", ")])
def test_huge_texts_are_encoded_about_once(words, between):
    draw = random.Random(1)
    text = between.join(draw.choices(words.split(), k=60_000))
    encoding, lengths = token_counts.load_encoding(tokenizer("byte_bpe_50k.tiktoken"))
    seen = []

    class Counting:
        def encode(self, part, **options):
            seen.append(len(part))
            return encoding.encode(part, **options)

    found = token_counts.count_text(text, Counting(), lengths, 1 << 14, 1 << 8)
    assert found == len(encoding.encode(text, allowed_special="all"))
    assert sum(seen) < 2.2 * len(text) and max(seen) < 1 << 15


def test_vectors_link_with_those_of_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 1.0]), (5, [1.0, 0.0, 0.0]), (4, [2.0, 0.0, 0.0]), (6, [1.0])]
    rows += [(7, [0.5, 0.5]), (7, [-1.0, 0.5])]
    groups = embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in groups} == {
        1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7)
    }


def test_share_prices_are_no_share_buttons():
    page = '<article><p>First</p><div class="share-prices"><p>Up</p></div><div class="share-buttons"><p>Post</p></div></article>'
    assert html_extraction.main_text(html_extraction.read_blocks(page), []) == "First\n\nUp"


def test_stages_that_need_no_labels(spark):
    """Near copies, a foreign passage and clean texts: the stages drop, cut and keep them."""
    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randrange(5000)}" for _ in range(200)) for _ in range(6)]
    passage = " ".join(f"p{i}" for i in range(60))
    made = [*texts, texts[0] + " end", None, "", f"{texts[1]} {passage}"[900:], f"alone {passage}"]
    rows = [(i, t, "s", "en", len(t or "")) for i, t in enumerate(made)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {*range(11)} - {6}
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    left = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == docs.columns and left[10].strip() == "alone"
    assert all(left[i] == text for i, text in enumerate(texts))
    pieces = corpus_pipeline.pack_sequences(spark, cut, "").collect()
    assert {p.doc_id for p in pieces} == {*left}


def test_whole_pipeline_packs_documents_that_it_was_given(spark, small_dir):
    docs = {r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    packed = {p.doc_id for p in pieces}
    assert packed <= docs and len(packed) > len(docs) / 2
    for doc in packed:
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc)
        assert sum(length for _, length, _ in own) == own[0][2]


def test_measures_hold_few_bytes_for_each_byte_of_text():
    texts = pa.array(["some words and more, " * 50] * 4000)
    assert len(np.concatenate(list(quality._measure(texts[:10])))) == 10
    tracemalloc.start()
    try:
        assert len(np.concatenate(list(quality._measure(texts)))) == 4000
        assert tracemalloc.get_traced_memory()[1] < 16 * texts.nbytes
    finally:
        tracemalloc.stop()
