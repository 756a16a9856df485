"""The package's operators applied to the stored tables: documents, pages, embeddings, labels and benchmark.

Every function takes a session and the folder that holds the tables, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm import (
    bpe,
    decontaminate,
    importance,
    jaccard_join,
    language,
    language_model,
    licenses,
    sharding,
    token_files,
    toxicity,
    vector_links,
)
from ledgerfold.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone, so that held-out documents stay held out in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document. Fold 1 of 3 is held out of training, to measure accuracy on it."""
    docs = table(spark, folder, "documents")
    model = language.fit_language_model(docs.filter(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"),
                        language.language_of(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for every document. Fold 2 of 4 is held out of training, to measure accuracy on it."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(docs, table(spark, folder, "labels").filter(_fold(4) != 2))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                         toxicity.toxicity_of(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds at least 80 percent of a benchmark item's five-word shingles, with the item."""
    docs = table(spark, folder, "documents")
    found = decontaminate.matches_of(spark, F.col("text"), table(spark, folder, "benchmark"))
    return (docs.select("doc_id", found.alias("found")).select("doc_id", F.explode("found").alias("m"))
            .select("doc_id", "m.*", (F.col("m.n_found") / F.col("m.n_shingles")).alias("containment")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a Jaccard similarity of at least 0.9."""
    groups = jaccard_join.similarity_groups(spark, table(spark, folder, "documents"), percent=90, words=3)
    return groups.withColumnRenamed("id", "doc_id")


def word_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document's word-level byte-pair encoding and of the text it decodes to."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.token_digests(spark, table(spark, folder, "documents").select("doc_id", "text"), vocabulary)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document: exact places of the four common phrases, and labels that allow edits."""
    base = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = table(spark, folder, "documents").select("doc_id", licenses.license_spans(F.col("text")).alias("f"))
    exact = F.filter("f.spans", lambda s: (s["edits"] == 0) & s["notice"].isin(*base))
    starts = F.transform(exact, lambda s: s["first_word"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    # The score is how much of its wording the best-preserved notice kept.
    kept = F.transform("f.spans", lambda s: 1 - s["edits"] / F.length(s["notice"]))
    return found.select(
        "doc_id", "f.n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"),
        labels(F.col("f.spans")).alias("labels"), F.coalesce(F.array_max(kept), F.lit(0.0)).alias("score"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of eight shards of nearly equal bytes."""
    placed = sharding.size_balanced_shards(spark, table(spark, folder, "documents"))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_file_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as byte-level token ids with coded boundaries, and read each document back."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(spark, table(spark, folder, "documents"), vocabulary,
                                          run_dir(spark, "token-files"))
    return token_files.read_documents(files).withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least 0.93, and the groups they form."""
    links = vector_links.vector_links(spark, table(spark, folder, "embeddings"))
    return links.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to read like the benchmark items, with every document's weight and score."""
    drawn = importance.resample(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.withColumnRenamed("id", "doc_id")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 chance of every document, by word counts and by a trained network. Fold 1 of 5 is held out."""
    docs = table(spark, folder, "documents")
    seen = docs.filter(_fold(5) != 1)
    model = language_model.train(spark, language_model.count_model(spark, seen), seen)
    scored = language_model.text_likelihoods(spark, docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
