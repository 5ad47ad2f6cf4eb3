"""Each operator on small made-up rows, against a brute-force answer or an exact round trip.

All texts, pages and vectors here are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripledger.llm import (
    embedding_dedup,
    hnsw,
    html_extraction,
    language_id,
    ngram_jaccard,
    packing,
    piece_sampling,
    quality,
    substring_dedup,
    token_counts,
)

WORD = re.compile("[^\x20\x09-\x0d]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "Two  words\n", "日本語 ▁ \x00 🙂", "x " * 3000, "<|endoftext|> it's odd  \n\n end "]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Random texts, exact copies, near copies and a shared passage, with odd ones in between."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(400)]
    made = [" ".join(draw.choices(words, k=draw.randint(20, 120))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=30))
    for text in made[:10]:
        near = text.split()
        near[draw.randrange(len(near))] = "changed"
        made += [text, " ".join(near), f"{passage} {text.upper()}", f"{' '.join(near[::-1])} {passage}"]
    return list(enumerate(made + ODD_TEXTS))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, i % 3, f"s{i % 4}" if i % 7 else None, None) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, source string, row string").repartition(3)


def groups_of(links, ids):
    """Smallest id reachable from each id."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def jaccard_groups(texts, words, share):
    """(id, set size, smallest id reachable) of each text, by comparing all pairs."""
    sets = {}
    for i, text in texts:
        w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b])
    ]
    low = groups_of([x for x in links if sets[x[0]] and sets[x[1]]], sets)
    return {(i, len(s), low[i]) for i, s in sets.items()}


@pytest.mark.parametrize("words,share", [(4, (85, 100)), (5, (80, 100)), (2, (50, 100))])
def test_jaccard_groups_match_brute_force(docs, texts, words, share):
    found = ngram_jaccard.near_duplicate_groups(docs, words=words, similarity=share).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == jaccard_groups(texts, words, share)


def test_jaccard_crowd_of_near_copies(spark, monkeypatch):
    """Versions of one text around the bound, compared in several blocks, some linked and some not."""
    monkeypatch.setattr(ngram_jaccard, "BLOCK_TEXTS", 40)
    draw = random.Random(3)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for i in range(260):
        version = list(base)
        for _ in range(draw.choice([1, 2, 4, 5, 6])):
            version[draw.randrange(len(base))] = f"v{draw.randrange(40)}"
        texts.append((i, " ".join(version)))
    expected = jaccard_groups(texts, 4, (85, 100))
    assert 20 < len({group for _, _, group in expected}) < 250
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = ngram_jaccard.near_duplicate_groups(docs, words=4, similarity=(85, 100)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == expected


def test_jaccard_crowds_with_one_leader_share_a_block(spark):
    """Tokens of a much copied text are held by different copies each, and still make one block."""
    draw = random.Random(4)
    rows = [(0, token, i, 40, i % 3, 90 + token) for i in range(90) for token in draw.sample(range(30), 8)]
    crowded = spark.createDataFrame(rows, "leader long, token long, id long, n long, component long, sharers long")
    blocks = ngram_jaccard._blocks(crowded).collect()
    assert len(blocks) == 90 and len({r.block for r in blocks}) == 1


def test_repeated_passages_match_brute_force(docs, texts):
    first = {}
    for i, text in texts:
        w = WORD.findall(text or "")
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    rows = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert len(rows) == len(texts) and rows[0].asDict().keys() == {*docs.columns, "n_removed"}
    for i, text in texts:
        w = WORD.findall(text or "")
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(gone))
        assert WORD.findall(rows[i].text or "") == [x for k, x in enumerate(w) if k not in gone]
        assert gone or rows[i].text == text


def test_passages_with_equal_hashes_stay(spark):
    """Two made-up words whose polynomial hashes agree modulo 2**64 are still different words."""
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join(letters[s] for s in signs) for letters in ("ab", "ba"))
    around = [f"w{i}" for i in range(12)]
    texts = [" ".join([*around[:6], word, *around[6:]]) for word in (one, other, other)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert found == {0: (texts[0], 0), 1: (texts[1], 0), 2: ("", 13)}


def test_packing_places_every_id_once(docs, texts):
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), window=256).collect()
    for i, text in texts:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(p.token_ids for p in own) == np.array(ids, "<u4").tobytes()
        assert all(p.doc_tokens == len(ids) and zlib.crc32(p.token_ids) is not None for p in own)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) == 256 and sum(size < 256 for size in ends.values()) <= 1


def test_packing_follows_target_shares(spark):
    rows = [(i, "word " * 99, "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), window=1000, shares={"a": 0.75, "b": 0.25})
    early = pieces.where("sequence_id < 20").groupBy("source").agg(F.sum("length")).collect()
    assert abs(dict(map(tuple, early))["a"] / 20_000 - 0.75) < 0.05


def test_packing_mixes_many_sources_in_every_window(spark):
    """One of 20 sources has a third of all tokens, and about a third of each window."""
    rows = [(i, "word " * 299, "big" if i % 3 == 0 else f"s{i % 19}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), window=2048)
    big = F.sum(F.when(F.col("source") == "big", F.col("length")).otherwise(0))
    windows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("size"), big.alias("big")).where("size = 2048").collect()
    assert len(windows) > 50 and all(0.15 < r.big / 2048 < 0.5 for r in windows)


@pytest.mark.parametrize("chunk,overlap", [(1 << 18, 1 << 10), (200, 16), (40, 4)])
def test_token_counts_match_the_tokenizer(docs, texts, chunk, overlap):
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = token_counts.count_tokens(
        docs, tokenizer("byte_bpe_50k.tiktoken"), chunk_chars=chunk, overlap_chars=overlap
    ).collect()
    wanted = {(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t in texts}
    assert {(r.doc_id, r.n_bytes, r.n_tokens) for r in found} == wanted


def test_sampled_pieces_spell_the_text_and_repeat(docs, texts):
    model = tokenizer("piece_bpe_32k.model")
    pieces = piece_sampling.encode_pieces(docs, model)
    once = {r.doc_id: r.piece_ids for r in pieces.collect()}
    assert once == {r.doc_id: r.piece_ids for r in piece_sampling.encode_pieces(docs.repartition(5), model).collect()}
    assert once != {r.doc_id: r.piece_ids for r in piece_sampling.encode_pieces(docs, model, seed=1).collect()}
    assert {(r.doc_id, r.text) for r in piece_sampling.decode_pieces(pieces, model).collect()} == set(texts)


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((300, 16))
    x[200:] = x[draw.integers(0, 60, 100)] + 0.05 * draw.standard_normal((100, 16))
    x[290:] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x * draw.uniform(0.5, 2, (300, 1)))]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0], []]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    return x.shape[0], rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_embedding_groups_match_brute_force(vectors):
    n, rows, df = vectors
    x = np.array([v for _, v in rows[:n]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    low = groups_of(zip(*np.nonzero(near), strict=True), [i for i, _ in rows])
    links = dict(enumerate(near.sum(axis=1)))
    found = embedding_dedup.embedding_groups(df).collect()
    assert {tuple(r) for r in found} == {(i, links.get(i, 0), low[i], low[i] == i) for i, _ in rows}


def test_embedding_groups_linked_beyond_full_lists(spark):
    """Two tight groups, cosine 0.99 inside and 0.96 across: all 24 vectors link with each other."""
    x = np.zeros((24, 26))
    x[:, 0] = np.sqrt(0.99)
    x[12:, :2] = np.sqrt(0.99) * np.array([0.96 / 0.99, np.sqrt(1 - (0.96 / 0.99) ** 2)])
    x[np.arange(24), np.arange(24) + 2] = 0.1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = embedding_dedup.embedding_groups(df).collect()
    assert {tuple(r) for r in found} == {(i, 23, 0, i == 0) for i in range(24)}


def test_embedding_groups_go_on_while_links_are_missing(vectors, monkeypatch):
    wanted = set(map(tuple, embedding_dedup.embedding_groups(vectors[2]).collect()))
    monkeypatch.setattr(embedding_dedup, "_orders_needed", lambda count, threshold: 0)
    assert set(map(tuple, embedding_dedup.embedding_groups(vectors[2]).collect())) == wanted


def test_nearest_vectors_recall_and_scores(vectors):
    n, rows, df = vectors
    x = np.array([v for _, v in rows[:n]])
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    found = hnsw.nearest_vectors(df, F.col("vec_id") % 10 == 0, k=5).collect()
    hits = 0
    for q in range(0, n, 10):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[q, r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores[q])[:5].tolist()))
    assert hits / (5 * n / 10) > 0.95 and {r.query_id for r in found} == set(range(0, n, 10))


def test_nearest_of_many_equal_vectors_have_the_smallest_ids(spark):
    x = np.random.default_rng(4).standard_normal((3000, 8))
    x[500:] = x[500]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    # The query's own vector is the longest, so its copies score highest.
    df = df.withColumn("embedding", F.when(F.col("vec_id") >= 500, F.transform("embedding", lambda v: v * 10)).otherwise(F.col("embedding")))
    found = hnsw.nearest_vectors(df, F.col("vec_id") == 510, k=20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [i for i in range(500, 521) if i != 510]


def test_main_text_of_pages(spark):
    article = "<article><h1>Title &amp; more</h1><p>First&nbsp; line<br>goes on<p>Second <a href='x>y'>link</a></article>"
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><header>Site</header><nav><a>Menu</a></nav>"
        f"<div class='cookie-notice'>Accept</div>{article}<section id=comments><p>Nice!</p></section><form>Send</form><footer>f</footer>"
    )
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page[:-40]), (3, None, None), (4, "junk", "plain text"), (5, "http://b.example", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(pages).collect()}
    wanted = "Title & more\n\nFirst line goes on\n\nSecond link"
    assert found == {1: wanted, 2: wanted, 3: "", 4: "plain text", 5: ""}


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='no-sidebar'", "div class='layout right-sidebar'", "form"])
@pytest.mark.parametrize("article", ["article", "div"])
def test_wrappers_named_after_asides_keep_their_text(wrapper, article):
    page = (
        f"<body><{wrapper}><{article}><h1>Title</h1><p>{'Some words. ' * 9}</p></{article}><div class=sidebar>Side</div>"
        f"</{wrapper.split()[0]}><section id=comments><p>{'Nice! ' * 99}</p></section></body>"
    )
    text = html_extraction.main_text(html_extraction.read_blocks(page), [])
    assert text == "Title\n\n" + ("Some words. " * 9).strip()


@pytest.mark.parametrize("outer", ["article", "article class='w-1/2'", "main", "div class=post"])
def test_titles_outside_the_body_container_stay(spark, outer):
    body = "Some words. " * 30
    page = (
        f"<body><div><a href=x>More pages</a></div><{outer}><h1>Title</h1><p>Lead</p><div class=body><p>{body}</p></div>"
        f"</{outer.split()[0]}></body>"
    )
    pages = spark.createDataFrame([(1, "http://a.example/1", page)], "page_id long, url string, html string")
    assert html_extraction.extract_main_text(pages).first().text == f"Title\n\nLead\n\n{body.strip()}"


def test_language_by_compression(spark):
    draw = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ster", "und", "cht", "ung"], "cc": ["ção", "ñe", "él", "ou"]}
    rows = []
    for i in range(150):
        lang = ("aa", "bb", "cc")[i % 3]
        text = " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(60))
        rows.append((i, text, lang))
    rows += [(900, None, "aa"), (901, "12 34 !!", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language_id.learn_languages(docs, usable=F.col("doc_id") < 100)
    found = {r.doc_id: r for r in language_id.identify_language(docs, learned).collect()}
    assert sorted(learned) == ["aa", "bb", "cc"]
    assert all(found[i].lang_pred == lang and found[i].lang_accepted for i, _, lang in rows if 100 <= i < 900)
    assert all(found[i].lang_pred == "und" and found[i].lang_score == 0 for i in (900, 901, 902))
    assert {r.lang_pred for r in language_id.identify_language(docs, {}).collect()} == {"und"}


def test_quality_from_text_and_site(spark):
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        good = i % 4 != 0
        words = ["".join(draw.choices("abcdefg", k=5)) for _ in range(50)]
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!#" for w in words), f"s{i % 5}", None))
        labels.append((i, int(good)))
    rows += [(1000, None, None, None), (1001, "", "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame(labels[:300], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.score_quality(docs, known).collect()}
    assert len(found) == len(rows)
    assert all(found[i].accepted == bool(good) for i, good in labels)
    assert found[1000].quality_score == found[1001].quality_score == 0


def test_empty_tables(spark, docs, vectors):
    none, no_vectors = docs.limit(0), vectors[2].limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert ngram_jaccard.near_duplicate_groups(none).isEmpty()
    assert substring_dedup.remove_repeated_passages(none).isEmpty()
    assert packing.pack_documents(none, tokenizer("word_bpe_49k.json")).isEmpty()
    assert token_counts.count_tokens(none, tokenizer("byte_bpe_50k.tiktoken")).isEmpty()
    assert piece_sampling.encode_pieces(none, tokenizer("piece_bpe_32k.model")).isEmpty()
    assert quality.score_quality(none.withColumn("lang", F.lit("x")), labels).isEmpty()
    assert embedding_dedup.embedding_groups(no_vectors).isEmpty()
    assert hnsw.nearest_vectors(no_vectors, F.lit(True)).isEmpty()
