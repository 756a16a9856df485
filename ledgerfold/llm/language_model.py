"""How likely each text of a corpus is, by word counts alone and by a gated recurrent network.

Words are runs of anything but white space, A-Z lower-cased, and every text ends with one more token. All training
texts are counted. The most frequent words have a row of their own in the network (see ``recurrent``); all others
share a row per ending, and within it a word's chance comes from its count. Frequent counts are sent to every task;
the counts of rarer words are joined, and no such word is frequent enough to skew that join.

The network learns where the texts are: every partition trains a copy on its share of them, and the copies are
averaged, weighted by tokens. So what it learns from grows with the corpus, and no text reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm import recurrent
from ledgerfold.llm.text import BLANK_SEPARATED, row_slices, word_hashes
from ledgerfold.session import run_dir

_WORDS = b"\xff" + BLANK_SEPARATED[1:]  # a zero byte belongs to a word, too
_ENDINGS = 64
_FREQUENT = 1 << 18  # the most words whose counts are sent to every task
_SLICE = 8 << 20


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, the class of its last two bytes, and where each text's words start."""
    hashes, starts = word_hashes(texts, _WORDS)
    parts = ((t.as_py() or "").encode("utf-8", "surrogatepass").translate(_WORDS) for t in texts)
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    last = np.flatnonzero((data[:-1] != 32) & (data[1:] == 32))
    return hashes.view(np.int64), (data[last].astype(np.int64) * 31 + data[last - 1]) % _ENDINGS, starts


@dataclass
class LanguageModel:
    """What scoring needs in every task, and where the counts of all words are stored."""

    counts: str
    tokens: int  # of all training texts, ends included
    distinct: int
    texts: int
    words: np.ndarray  # the frequent words' hashes in order; then their counts and rows
    word_counts: np.ndarray
    word_rows: np.ndarray
    ending_rows: np.ndarray  # the row of each ending's other words, and what their counts add up to
    ending_totals: np.ndarray
    network: recurrent.GatedModel

    def rows_of(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """The row of each token, where each text's tokens start; and per word, its hash, class and count (or 0)."""
        hashes, endings, starts = _tokens(texts)
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        known = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        counts = np.zeros(len(hashes), np.int64)
        counts[known] = self.word_counts[at[known]]
        own = self.ending_rows[endings]
        own[known] = self.word_rows[at[known]]
        # Row 0 ends each text, so each text's tokens start as many places later as there are texts before it.
        rows = np.zeros(len(hashes) + len(texts), np.int64)
        rows[np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), np.diff(starts))] = own
        return rows, starts + np.arange(len(texts) + 1), hashes, endings, counts


def count_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(``word``, ``ending``, ``n``): how often each word, named by its hash, occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch.column(0), size=_SLICE):
                hashes, endings, _ = _tokens(batch.column(0)[rows])
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(endings[first]), pa.array(n)],
                                                 ["word", "ending", "n"])

    counted = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> pa.Table:
    """The most frequent words, at most ``most``, found by cutting a histogram of counts on a log scale."""
    level = F.floor(F.log2("n") * 8)
    cut, held = None, 0
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        held += r["count"]
        if held > most:
            break
        cut = r["level"]
    return counts.filter(level >= cut if cut is not None else F.lit(False)).toArrow().sort_by("word")


def count_model(spark: SparkSession, texts: DataFrame, rows: int = 4096, text_col: str = "text") -> LanguageModel:
    """The model before training: every chance comes from the counts of all ``texts``."""
    path = f"{run_dir(spark, 'language-model')}/counts"
    count_words(texts, text_col).write.parquet(path)
    counts = spark.read.parquet(path)
    ends = texts.count()
    totals = np.zeros((_ENDINGS, 2), np.int64)  # per ending: tokens and distinct words
    for r in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        totals[r[0]] = r[1], r[2]
    found = _frequent(counts, _FREQUENT)
    words, endings, n = (found[c].to_numpy() for c in ("word", "ending", "n"))
    chosen = np.lexsort((words, -n))[:rows]
    first_row, sizes, others = [0, 1], [ends], []
    word_rows = np.full(len(words), -1)
    rest = totals.copy()
    for k in range(_ENDINGS):
        members = chosen[endings[chosen] == k]
        word_rows[members] = len(sizes) + np.arange(len(members))
        rest[k] -= n[members].sum(), len(members)
        sizes += [*n[members].tolist(), int(rest[k, 0])]
        others.append(len(sizes) - 1)
        first_row.append(len(sizes))
    others = np.array(others)
    word_rows = np.where(word_rows < 0, others[endings], word_rows)
    network = recurrent.untrained(np.array(first_row), np.array(sizes, float))
    return LanguageModel(path, int(totals[:, 0].sum()) + ends, int(totals[:, 1].sum()) + (ends > 0), ends, words, n,
                         word_rows, others, rest[:, 0] + 0.5 * (rest[:, 1] + 1), network)


def _averaged(copies: DataFrame) -> DataFrame:
    """Sums of weights and tokens, first over many tasks and then in one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens = 0, 0
        for batch in batches:
            for weights, n in zip(batch.column(0), batch.column(1), strict=True):
                total, tokens = total + np.frombuffer(weights.as_py()), tokens + n.as_py()
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([tokens])],
                                             ["weights", "tokens"])

    for tasks in (64, 1):
        copies = copies.repartition(tasks).mapInArrow(add, "weights binary, tokens long")
    return copies


def train(spark: SparkSession, model: LanguageModel, texts: DataFrame, share: float = 1.0, rounds: int = 2,
          text_col: str = "text") -> LanguageModel:
    """The model after ``rounds`` rounds of training, each on another part of the texts, by default of all of them.

    A smaller ``share`` trains faster. Parts are picked by a hash of the text. Without a text to learn from the model stays as it was.
    """
    pick = F.pmod(F.xxhash64(text_col, F.lit("round")), F.lit(1_000_000)) / (1_000_000 * share / rounds)
    for step in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], rate: float = 0.1 / (step + 1)) -> Iterator[pa.RecordBatch]:
            network, tokens = shared.value.network, 0
            for batch in batches:
                for part in row_slices(batch.column(0), size=_SLICE):
                    rows, starts, *_ = shared.value.rows_of(batch.column(0)[part])
                    network = recurrent.train(network, rows, starts, rate=rate)
                    tokens += len(rows)
            if tokens:
                flat = np.concatenate([w.ravel() for w in network.weights.values()]).astype(float) * tokens
                yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary()), pa.array([tokens])],
                                                 ["weights", "tokens"])

        chosen = texts.filter(F.floor(pick) == step).select(F.col(text_col).alias("text"))
        for total in _averaged(chosen.mapInArrow(learn, "weights binary, tokens long")).collect():
            flat, old = np.frombuffer(total["weights"]) / total["tokens"], model.network.weights
            cuts = np.cumsum([w.size for w in old.values()])[:-1]
            new = {k: part.reshape(old[k].shape).astype(np.float32) for k, part in zip(old, np.split(flat, cuts), strict=True)}
            model = LanguageModel(**{**vars(model), "network": recurrent.GatedModel(model.network.first_row, new)})
    return model


def _scored(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    shared = spark.sparkContext.broadcast(model)
    schema = "struct<n_tokens:long,n_known:long,base:double,score:double,rare:array<struct<word:long,n:long>>>"

    def one_slice(texts: pa.Array) -> pa.Array:
        m: LanguageModel = shared.value
        rows, starts, hashes, endings, counts = m.rows_of(texts)
        chances = recurrent.log_likelihoods(m.network, rows, starts)
        score = np.add.reduceat(chances.astype(float), starts[:-1]) / np.log(10)
        at = starts - np.arange(len(starts))
        text_of = np.repeat(np.arange(len(texts)), np.diff(at))

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_of, values, len(texts))

        # Words sent to this task add the log of their count here; those in `rare` will do so after the join.
        word_logs = np.where(counts > 0, np.log10(counts + 0.5), 0.0)
        shares_row = np.isin(rows, m.ending_rows)
        shares_row = np.delete(shares_row, starts[1:] - 1)
        score += per_text(np.where(shares_row, word_logs - np.log10(m.ending_totals)[endings], 0.0))
        n_tokens = np.diff(starts)
        base = per_text(word_logs) + np.log10(m.texts + 0.5) - n_tokens * np.log10(m.tokens + 0.5 * (m.distinct + 1))
        known = per_text(counts > 0).astype(np.int64) + (m.texts > 0)
        rare = np.flatnonzero(counts == 0)
        order = rare[np.lexsort((hashes[rare], text_of[rare]))]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (text_of[order[1:]] != text_of[order[:-1]])
        first = np.flatnonzero(new)
        pairs = pa.StructArray.from_arrays(
            [pa.array(hashes[order[first]]), pa.array(np.diff(np.append(first, len(order))))], ["word", "n"])
        ends = np.searchsorted(text_of[order[first]], np.arange(len(texts) + 1))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)
        return pa.StructArray.from_arrays([pa.array(n_tokens), pa.array(known), pa.array(base), pa.array(score), lists],
                                          ["n_tokens", "n_known", "base", "score", "rare"])

    @F.arrow_udf(schema)
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [one_slice(texts[rows]) for rows in row_slices(texts, size=_SLICE)]
            yield pa.concat_arrays(parts or [one_slice(pa.array([""]))[:0]])

    return scored(text)


def text_likelihoods(spark: SparkSession, docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(``id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``) for every row of ``docs``.

    ``base_score`` is the log10 chance of the whole text when each token is drawn by its count plus one half,
    ``score`` the same by the trained model, and ``n_known`` counts the tokens seen in training. A null or empty
    text is its end alone. Rows that repeat are scored one by one; an empty table gives an empty result. A model of
    no texts gives every token the chance of an unseen one. Words are told apart by 64-bit hashes.
    """
    path = f"{run_dir(spark, 'text-likelihoods')}/scores"
    docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                _scored(spark, F.col(text_col), model).alias("s")).select("id", "row", "s.*").write.parquet(path)
    scored = spark.read.parquet(path)
    pairs = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
    counts = spark.read.parquet(model.counts).select("word", "n")
    rare = pairs.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("seen"))
    logs, seen = (F.coalesce(c, F.lit(0)) for c in ("logs", "seen"))
    return scored.drop("rare").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + seen).alias("n_known"), (F.col("base") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"))
