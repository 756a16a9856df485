"""Importance resampling: draw the documents of a corpus that read most like a target collection.

A feature is a run of one or more words, joined by single spaces, and falls into a bucket by its CRC-32. A text is
read once: the checksum of everything read so far is kept after each word. The checksum of any run then comes from
two of these prefixes, by shifting the first one over the run's bytes and cancelling it from the second. Both steps
are linear over GF(2), so whole columns of runs are done at a time and no feature's text is ever built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.llm.text import ALNUM, row_slices
from ledgerfold.session import run_dir

_POLYNOMIAL = 0xEDB88320  # CRC-32, lowest bit first
_BITS = np.uint32(1) << np.arange(32, dtype=np.uint32)
_SEGMENT = 1 << 20
_SPACE = np.uint32(crc32(b" "))


def _mapped(tables: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit words, given as one look-up table per byte."""
    return (tables[0][words & 255] ^ tables[1][words >> 8 & 255] ^ tables[2][words >> 16 & 255]
            ^ tables[3][words >> 24])


@lru_cache(maxsize=None)
def _shift_tables(power: int) -> np.ndarray:
    """The map that moves a checksum over 2**power bytes."""
    if power:
        half = _shift_tables(power - 1)
        images = _mapped(half, _mapped(half, _BITS))
    else:
        images = _BITS
        for _ in range(8):
            images = images >> 1 ^ np.where(images & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    tables = np.zeros((4, 256), np.uint32)
    for bit in range(8):
        chosen = np.arange(256) >> bit & 1 == 1
        tables[:, chosen] ^= images.reshape(4, 8)[:, bit, None]
    return tables


def shifted(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each checksum contributes once ``lengths`` more bytes have been read."""
    out = checksums.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        on = np.flatnonzero(lengths >> power & 1)
        out[on] = _mapped(_shift_tables(power), out[on])
    return out


class WordStream:
    """The words of a text column with the running checksum after each, one space before every word.

    Texts are read in segments that end between words, so memory stays bounded however long a text is.
    """

    def __init__(self, texts: pa.Array):
        sums, lengths, counts, last = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], [], 0
        for text in texts:
            data = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(ALNUM)
            begin = found = 0
            while begin < len(data):
                end = data.find(b" ", begin + _SEGMENT)
                words = data[begin:end if end >= 0 else len(data)].split()
                begin = end if end >= 0 else len(data)
                read = accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=last)
                sums.append(np.fromiter(read, np.uint32, len(words) + 1)[1:])
                lengths.append(np.fromiter(map(len, words), np.int64, len(words)))
                last = int(sums[-1][-1]) if words else last
                found += len(words)
            counts.append(found)
        self.sums, self.lengths = np.concatenate(sums), np.concatenate(lengths)
        self.counts = np.array(counts, np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The checksums of all runs of ``size`` words within a row, and the index of each run's first word."""
        begin = np.arange(len(self.sums) - size + 1)
        row = np.repeat(np.arange(len(self.counts)), self.counts)
        begin = begin[row[begin] == row[begin + size - 1]]
        end = begin + size - 1
        ends = np.cumsum(self.lengths + 1)
        before = np.concatenate([[np.uint32(0)], self.sums[:-1]])[begin]
        opened = _mapped(_shift_tables(0), before) ^ _SPACE  # the space before the run belongs to the prefix
        return self.sums[end] ^ shifted(opened, ends[end] - ends[begin] + self.lengths[begin]), begin


def bucket_counts(texts: DataFrame, text_col: str, words: int, buckets: int) -> DataFrame:
    """(``bucket``, ``n``): how many features of all texts, repeats counted, fall into each bucket that has any."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in row_slices(batch.column(0)):
                stream = WordStream(batch.column(0)[rows])
                for size in range(1, words + 1):
                    totals += np.bincount(stream.runs(size)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, targets: DataFrame, text_col: str = "text", words: int = 1,
                 buckets: int = 10_000) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier its features are in ``targets`` than in ``docs``.

    Every bucket counts as seen once more than it was, and the figure is rounded down. All texts of both tables are
    counted; only one number per bucket reaches the driver.
    """
    def counts(texts: DataFrame) -> list[int]:
        found = {r["bucket"]: r["n"] for r in bucket_counts(texts, text_col, words, buckets).collect()}
        return [found.get(b, 0) for b in range(buckets)]

    here, there = counts(docs), counts(targets)
    all_here, all_there = sum(here) + buckets, sum(there) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * all_here / ((s + 1) * all_there)))
                     for s, t in zip(here, there, strict=True)], np.int64)


def weights_of(spark: SparkSession, text: Column, gains: np.ndarray, words: int = 1) -> Column:
    """Each text's ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains; 0 for a null text."""
    shared = spark.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = []
            for rows in row_slices(texts):
                stream = WordStream(texts[rows])
                features, weight = np.zeros(len(stream.counts), np.int64), np.zeros(len(stream.counts), np.int64)
                for size in range(1, words + 1):
                    checksums, begin = stream.runs(size)
                    upto = np.concatenate([[0], np.cumsum(shared.value[checksums % len(shared.value)])])
                    cuts = np.searchsorted(begin, stream.starts)
                    features += np.diff(cuts)
                    weight += np.diff(upto[cuts])
                parts.append((stream.counts, features, weight))
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * 3
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return weigh(text)


def _ranked(spark: SparkSession, rows: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """``rows`` with ``place``, their position in ``order`` from 1: no task sorts more than its own range."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder).withColumn("_part", F.shiftright("_row", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = stored.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return stored.join(F.broadcast(parts), "_part").withColumn("place", place).drop("_part", "_row", "_before")


def resample(spark: SparkSession, docs: DataFrame, targets: DataFrame, percent: int = 10, min_words: int = 20,
             words: int = 1, buckets: int = 10_000, seed: str = "2024", id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(``id``, ``n_features``, ``weight``, ``score``, ``rank``) for every document; ``rank`` is null if not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` percent are drawn without replacement, each with
    a chance that grows with its weight: the score adds to the weight a Gumbel noise that depends on seed and id
    alone, and the highest scores win, ties going to the smaller id. Null and empty texts have no features and
    weight 0; a null id counts as empty text in the noise. Rows that repeat are scored and ranked one by one. An
    empty table gives an empty result, and without targets all features are equally telling.
    """
    out = run_dir(spark, "importance")
    gains = bucket_gains(docs, targets, text_col, words, buckets)
    found = docs.select(F.col(id_col).alias("id"), weights_of(spark, F.col(text_col), gains, words).alias("f"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    score = F.col("f.weight") + F.floor(-1000 * F.log(-F.log(chance)))
    found.select("id", "f.n_features", "f.weight", score.alias("score"),
                 (F.col("f.n_words") >= min_words).alias("_fits")).write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    drawn = scores.agg(F.count_if("_fits")).first()[0] * percent // 100
    placed = _ranked(spark, scores, [F.col("_fits").desc(), F.col("score").desc(), F.col("id").asc()], f"{out}/ranks")
    return placed.select("id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
