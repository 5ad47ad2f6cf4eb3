"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again as the next one's ``docs``.  All but the last return
the columns of ``documents``.  Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import language_id, ngram_jaccard, packing, quality, substring_dedup
from tripledger.llm.queries import read_table, tokenizer_file
from tripledger.llm.staging import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality.score_quality(docs, read_table(spark, data_dir, "labels"), threshold=0.3)
    return docs.join(scores.where("accepted").select("doc_id").distinct(), "doc_id", "left_semi")


def keep_clear_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language, or between two; fill a missing ``lang`` with the one found."""
    found = language_id.identify_language(docs, language_id.learn_languages(docs), min_margin=0.002)
    return found.where("lang_accepted").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group whose sets of five-word shingles are at least 80 % alike."""
    groups = ngram_jaccard.near_duplicate_groups(docs, words=5, similarity=(80, 100))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left."""
    cut = substring_dedup.remove_repeated_passages(docs)
    left = cut.where("n_removed < n_words OR n_words = 0")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents left into sequences of 2048 tokens, mixed by source."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), window=2048, end_id=1)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("language identification", keep_clear_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
