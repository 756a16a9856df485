"""From raw documents to training tokens: clean, de-duplicate, decontaminate and tokenize a corpus.

Each stage takes (spark, docs, folder) and returns the documents that stay, with their columns as they were; the
last one returns tokens. ``folder`` holds the tables the stages learn from or check against. Null texts and texts
without a letter leave in the first stage; rows with a null ``doc_id`` are filtered like any other but never
count as duplicates. Columns beyond ``doc_id`` and ``text`` may have any name and pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm import bpe, decontaminate, jaccard_join, language, toxicity
from ledgerfold.session import run_dir

TOXIC = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without a letter.

    Every other text stays, whichever language it is in. The same texts stay when no document has a language label
    to learn from.
    """
    model = language.fit_language_model(spark.read.parquet(f"{folder}/documents.parquet"))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(language.language_of(spark, F.col("text"), model)["lang"] != language.UNKNOWN)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxic passage."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit_toxicity_model(docs, labels)
    return docs.filter(toxicity.toxicity_of(spark, F.col("text"), model) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 percent of its five-word shingles.

    Documents that share an id but not their text are told apart; of rows equal in both, one stays.
    """
    key = "hash of id and text"  # the same in every read of a row, so it needs no stored copy of the documents
    known = docs.filter(F.col("doc_id").isNotNull()).withColumn(key, F.xxhash64("doc_id", "text"))
    groups = jaccard_join.similarity_groups(spark, known, percent=80, words=5, id_col=key)
    ids = known.select(F.col(key).alias("id"), "doc_id").distinct()
    first = groups.join(ids, "id").groupBy("component_id").agg(F.min(F.struct("doc_id", "id")).alias("first"))
    kept = known.join(first.select(F.col("first.id").alias(key)), key, "left_semi").dropDuplicates([key])
    return kept.select(docs.columns).union(docs.filter(F.col("doc_id").isNull()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return docs.filter(F.size(decontaminate.matches_of(spark, F.col("text"), benchmark)) == 0)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.tokenized(spark, docs.select("doc_id", "text"), vocabulary)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's result is written before the next one reads it."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
