"""Text likelihoods: the network against step-by-step versions, and the counts against a plain version."""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from ledgerfold.llm import language_model, queries, recurrent

FIRST = np.array([0, 1, 4, 9])


@pytest.fixture()
def network():
    model = recurrent.untrained(FIRST, np.arange(1.0, 10.0), units=4)
    rng = np.random.default_rng(0)
    for k, w in model.weights.items():
        model.weights[k] = (w + rng.normal(0, 0.5, w.shape)).astype(np.float64)
    return model


def next_chances(model, state):
    """The chance of every row after a state, without any shortcut."""
    w = model.weights
    classes = np.exp(w["class"] @ state + w["class_bias"])
    rows = np.exp(w["row"] @ state + w["row_bias"])
    return np.concatenate([classes[k] / classes.sum() * rows[a:b] / rows[a:b].sum()
                           for k, (a, b) in enumerate(zip(FIRST, FIRST[1:]))])


def test_whole_texts_are_read_with_their_state(network, monkeypatch):
    monkeypatch.setattr(recurrent, "_SLOTS", 3)
    monkeypatch.setattr(recurrent, "_CHUNK", 5)
    rng = np.random.default_rng(1)
    texts = [[*rng.integers(1, 9, n), 0] for n in (0, 4, 40, 1, 7, 7, 0, 3)]
    want = []
    for text in texts:
        state, before = np.zeros(4), 0
        for row in text:
            state = recurrent._step(network.weights["input"][[before]], state[None], network.weights["state"])[0][0]
            chances = next_chances(network, state)
            assert chances.sum() == pytest.approx(1)
            want.append(math.log(chances[row]))
            before = row
    starts = np.cumsum([0, *map(len, texts)])
    assert recurrent.log_likelihoods(network, np.concatenate(texts), starts) == pytest.approx(want, abs=1e-4)


def test_gradients_equal_small_differences(network):
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(0, 9, (2, 5, 3))
    carried, state = (rng.random((5, 3)) > 0.3).astype(float), rng.normal(0, 0.5, (3, 4))

    def loss():
        now, total = state, 0.0
        for t in range(5):
            now = recurrent._step(network.weights["input"][inputs[t]], now * carried[t, :, None], network.weights["state"])[0]
            total -= sum(math.log(next_chances(network, s)[row]) for s, row in zip(now, targets[t]))
        return total / targets.size

    grads, _ = recurrent._gradients(network, inputs, targets, carried, state)
    for name, weights in network.weights.items():
        for at in rng.integers(0, weights.size, 6):
            value = weights.flat[at]
            weights.flat[at] = value + 1e-5
            up = loss()
            weights.flat[at] = value - 1e-5
            slope = (up - loss()) / 2e-5
            weights.flat[at] = value
            assert grads[name].flat[at] == pytest.approx(slope, abs=1e-5), name


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain(docs, seen):
    counts = Counter(w for _, t in seen for w in words_of(t))
    total = counts.total() + 0.5 * (len(counts) + 1)
    return {i: (len(words_of(t)), sum(w in counts for w in words_of(t)),
                sum(math.log10((counts[w] + 0.5) / total) for w in words_of(t))) for i, t in docs}


@pytest.mark.parametrize("frequent", [0, 40, 1 << 18])
def test_counts_equal_the_plain_version(spark, frequent, monkeypatch):
    monkeypatch.setattr(language_model, "_FREQUENT", frequent)
    docs = [(1, "The loan the LOAN\x0bdue"), (2, None), (3, ""), (4, "a\x00b é É  "), (5, "due " * 3000), (6, "new words here new"),
            (7, "The loan the LOAN\x0bdue"), (None, "x")] + [(10 + i, f"w{i % 50} the w{i % 7}") for i in range(90)]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, row int, score string")
    seen = [d for d in docs if d[0] != 6]
    model = language_model.count_model(spark, table.filter("doc_id <> 6 or doc_id is null"), rows=20)
    model = language_model.train(spark, model, table, share=1.0)
    got = {r.id: r for r in language_model.text_likelihoods(spark, table, model).collect()}
    for i, (n, known, base) in plain(docs, seen).items():
        assert (got[i].n_tokens, got[i].n_known) == (n, known) and got[i].base_score == pytest.approx(base)
        assert got[i].score < 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.train(spark, language_model.count_model(spark, none), none)
    assert language_model.text_likelihoods(spark, none, model).count() == 0
    one = language_model.text_likelihoods(spark, spark.createDataFrame([(1, "a b")], none.schema), model).first()
    assert (one.n_tokens, one.n_known) == (3, 0) and one.base_score == pytest.approx(0)


def test_stored_documents_are_likelier_than_by_counts(spark, data_root):
    base = f"{data_root}/sf0.01"
    docs = [(r.doc_id, r.text) for r in queries.table(spark, base, "documents").collect()]
    want = plain(docs, [d for d in docs if crc32(str(d[0]).encode()) % 5 != 1])
    rows = queries.document_likelihoods(spark, base).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_tokens, r.n_known) == want[r.doc_id][:2] and r.base_score == pytest.approx(want[r.doc_id][2])
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 1)
    held = [r for r in rows if r.held_out]
    tokens = sum(r.n_tokens for r in held)
    print("per token", sum(r.base_score for r in held) / tokens, sum(r.score for r in held) / tokens)
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.02 * tokens


def test_training_uses_every_text(spark):
    table = spark.createDataFrame([(1, "a b a b a b")], "doc_id long, text string")
    before = language_model.count_model(spark, table)
    after = language_model.train(spark, before, table)
    assert not np.array_equal(before.network.weights["row_bias"], after.network.weights["row_bias"])
