"""Importance resampling against a plain version that builds every feature's text."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest

from ledgerfold.llm import importance, queries

SCHEMA = "doc_id long, text string, score string, rank string"  # two columns clash with result names


def features(text, size):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), [" ".join(words[i:i + k]) for k in range(1, size + 1) for i in range(len(words) - k + 1)]


def plain(docs, targets, size, buckets=10_000, percent=10, min_words=20):
    def bucket(feature):
        return crc32(feature.encode()) % buckets
    here = Counter(bucket(f) for _, t in docs for f in features(t, size)[1])
    there = Counter(bucket(f) for t in targets for f in features(t, size)[1])
    a, b = here.total() + buckets, there.total() + buckets
    gain = [math.floor(1000 * math.log((there[k] + 1) * a / ((here[k] + 1) * b))) for k in range(buckets)]
    rows, fit = {}, []
    for i, text in docs:
        n, found = features(text, size)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[i] = [len(found), weight, score, None]
        fit += [(-score, i)] if n >= min_words else []
    for place, (_, i) in enumerate(sorted(fit)[:len(fit) * percent // 100], 1):
        rows[i][3] = place
    return rows


def test_any_run_comes_from_two_prefixes(monkeypatch):
    monkeypatch.setattr(importance, "_SEGMENT", 7)  # many segments in a short text
    texts = ["Über den Wolken, 12 x", None, "", "...", "a", "same same SAME " * 9, "x" * 300 + " y"]
    stream = importance.WordStream(pa.array(texts))
    for size in (1, 2, 5):
        want = [crc32(f.encode()) for t in texts for f in features(t, size)[1] if f.count(" ") == size - 1]
        assert stream.runs(size)[0].tolist() == want


@pytest.mark.parametrize("size", [1, 2])
def test_equals_the_plain_version(spark, size):
    rng = random.Random(5)
    words = ["Loan", "due", "été", "a-b", "x1", "the", "of"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(120)]
    docs += [(500 + i, docs[3][1]) for i in range(5)] + [(900, None), (901, ""), (902, "!?"), (903, "long word " * 30_000)]
    targets = ["the due loan of été", "w1 w2 w3", None]
    table = spark.createDataFrame([(i, t, "x", None) for i, t in docs], SCHEMA)
    got = importance.resample(spark, table, spark.createDataFrame([(t,) for t in targets], "text string"), words=size)
    assert {r.id: [r.n_features, r.weight, r.score, r.rank] for r in got.collect()} == plain(docs, targets, size)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(None, "a " * 20, None, None)] * 10, SCHEMA)
    assert importance.resample(spark, none, some).count() == 0
    assert [r.rank for r in importance.resample(spark, some, none).collect()].count(1) == 1


def test_stored_tables(spark, data_root):
    base = f"{data_root}/odd"
    docs = [(r.doc_id, r.text) for r in queries.table(spark, base, "documents").collect()]
    want = plain(docs, [r.text for r in queries.table(spark, base, "benchmark").collect()], 1)
    got = queries.benchmark_like_documents(spark, base)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    rows = {r[0]: list(r[1:]) for r in got.collect()}
    assert rows == want
