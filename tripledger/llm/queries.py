"""The operators applied to whole tables of a data folder, one function each.

Every function takes a session and a folder holding ``documents.parquet``,
``labels.parquet``, ``pages.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.  Those that
need a vocabulary take the folder of tokenizer files, by default the one that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import (
    byte_bpe,
    collocations,
    embedding_dedup,
    hnsw,
    html_extraction,
    importance_resampling,
    language_id,
    ngram_jaccard,
    packing,
    piece_sampling,
    quality,
    substring_dedup,
    token_counts,
)
from tripledger.llm.staging import stage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links at cosine 0.95 and its group."""
    return embedding_dedup.embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def sampled_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A sampled segmentation of each document, and whether its pieces spell the text again."""
    docs = read_table(spark, data_dir, "documents")
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    pieces = stage(piece_sampling.encode_pieces(docs, model), "sampled-pieces")
    decoded = piece_sampling.decode_pieces(pieces, model)
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", F.xxhash64("text").alias("decoded_hash"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, words cut because an earlier document has the passage, and a digest of the rest."""
    cut = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"), window=13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    return ngram_jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4, similarity=(85, 100))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page and its length in code points."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth vector."""
    return hnsw.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def held_out(id_column: str) -> Column:
    """A quarter of the documents, by a checksum of their id, that no language is learned from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    learned = language_id.learn_languages(docs, usable=~held_out("doc_id"))
    found = language_id.identify_language(docs.select("doc_id", "text"), learned)
    return found.select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens, mixed by source."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer, window=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document from its text and its site, learned from the labels."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the quarter drawn by it."""
    ranked = importance_resampling.rank_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=25, min_words=20, seed=7
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's byte-level tokens, and digests of the ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    # Written between the steps, so that encoding and decoding do not hold their Python processes at once.
    encoded = stage(encoded.withColumn("ids_sha256", F.sha2("token_ids", 256)), "token-ids")
    decoded = byte_bpe.decode_texts(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two to four words that occur together more often than apart, per language."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"), least=30, longest=4, top=2000)
