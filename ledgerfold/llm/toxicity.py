"""Toxicity scores from averaged subword embeddings and a linear softmax, both learned together.

A passage is the average of the embedding vectors of all character n-grams in it. Spellings never seen in training
still share most of their n-grams with known ones. A few insults in a long text would drown in one average over
the whole text, so every overlapping passage is scored and the text takes its most toxic passage's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.samples import labelled_texts
from ledgerfold.llm.subwords import Subwords, WordValues
from ledgerfold.llm.text import split_words

WINDOW = 8  # words in half a passage; passages overlap by half
_GRAMS = Subwords(sizes=(3, 4, 5), buckets=1 << 16)


@dataclass
class ToxicityModel:
    """Subword embeddings, and the weights and bias that turn an average into the log-odds of being toxic."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: float

    def word_parts(self, words: list[bytes]) -> np.ndarray:
        """Per word, its n-grams' summed share of the log-odds and their number."""
        odds, out = self.embeddings @ self.weights, [np.empty((0, 2), np.float32)]
        for i in range(0, len(words), 20_000):
            ids, starts = _GRAMS.ids(words[i:i + 20_000])
            total = sum(odds[column] for column in ids.T), (ids < _GRAMS.buckets).sum(1)
            out.append(np.stack([np.add.reduceat(t, starts) for t in total], 1).astype(np.float32))
        return np.concatenate(out)


def passage_odds(parts: np.ndarray, starts: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log-odds of every passage, its first word, first passage of each row) for rows that all have words.

    Passages are two neighbouring half windows; a row that fits one half window is one passage.
    """
    halves = -(-np.diff(starts) // WINDOW)
    begin = np.concatenate([[0], np.cumsum(halves)])
    at = np.repeat(starts[:-1], halves) + WINDOW * (np.arange(begin[-1]) - np.repeat(begin[:-1], halves))
    sums = np.add.reduceat(parts, at)
    joined = sums.copy()
    inner = np.ones(len(sums), bool)
    inner[begin[1:] - 1] = False  # the last half window of a row has no right neighbour
    joined[:-1][inner[:-1]] += sums[1:][inner[:-1]]
    return joined[:, 0] / joined[:, 1] + bias, at, begin[:-1]


def fit(texts: list[str], toxic: list[int], width: int = 8, rounds: int = 8, steps: int = 15,
        seed: int = 11) -> ToxicityModel:
    """Fit on whole texts labelled 0 or 1.

    Labels belong to texts, not passages, so each round picks every text's most toxic passage under the current
    model and fits those to the labels. The first round picks by how much more often a word's texts are toxic than
    chance would have it.
    """
    rng = np.random.default_rng(seed)
    index: dict[bytes, int] = {}
    rows = [np.array([index.setdefault(w, len(index)) for w in split_words(t)], np.int64) for t in texts]
    truth = np.array([int(y) for y, words in zip(toxic, rows, strict=True) if len(words)], np.float32)
    rows = [words for words in rows if len(words)]
    model = ToxicityModel(np.zeros((_GRAMS.buckets + 1, width), np.float32),
                          rng.normal(0, 1, width).astype(np.float32), 0.0)
    if len(np.unique(truth)) < 2:  # nothing to tell apart: score everything by the one label there is
        model.bias = 6.0 if truth.sum() else -6.0
        return model
    chain = np.concatenate(rows)
    starts = np.concatenate([[0], np.cumsum([len(words) for words in rows])])
    vocabulary = [w[:64] for w in index]
    owner_end = np.repeat(starts[1:], np.diff(starts))
    moments = [1e-6, 1e-6, 1e-6]
    row_of_word = np.repeat(np.arange(len(rows)), np.diff(starts))
    once = np.unique(chain * len(rows) + row_of_word)
    texts_with = np.bincount(once // len(rows), minlength=len(vocabulary))
    chance = texts_with * truth.mean()
    surplus = (np.bincount(once // len(rows), truth[once % len(rows)], len(vocabulary)) - chance) / np.sqrt(chance + 1)
    kept = np.empty(0, np.int64)  # worst passages of clean texts so far: they must stay clean
    for turn in range(rounds):
        parts = model.word_parts(vocabulary) if turn else np.stack([surplus, np.ones(len(surplus))], 1)
        odds, at, first = passage_odds(parts[chain], starts, model.bias)
        passage_row = np.repeat(np.arange(len(rows)), np.diff(np.append(first, len(odds))))
        best = np.flatnonzero(odds == np.maximum.reduceat(odds, first)[passage_row])
        top = at[best[np.unique(passage_row[best], return_index=True)[1]]]
        kept = np.union1d(kept, top[truth == 0])
        begin = np.concatenate([top[truth == 1], kept])
        goal = np.arange(len(begin)) < truth.sum()
        span = begin[:, None] + np.arange(2 * WINDOW)
        real = span < owner_end[begin][:, None]
        words, place = np.unique(chain[span[real]], return_inverse=True)
        owner = np.nonzero(real)[0]
        ids, heads = _GRAMS.ids([vocabulary[i] for i in words])
        sizes = np.diff(np.append(heads, len(ids)))
        number = np.add.reduceat((ids < _GRAMS.buckets).sum(1), heads)
        count = np.bincount(owner, number[place], len(begin)).astype(np.float32)
        for _ in range(steps):
            vectors = np.add.reduceat(sum(model.embeddings[column] for column in ids.T), heads)[place]
            bags = np.stack([np.bincount(owner, v, len(begin)) for v in vectors.T], 1) / count[:, None]
            miss = goal - 1 / (1 + np.exp(-(bags @ model.weights + model.bias)))
            pull = (miss / count)[owner]
            by_word = np.bincount(place, pull, len(words))
            spread = np.repeat(by_word, sizes)
            by_gram = sum(np.bincount(column, spread, _GRAMS.buckets + 1) for column in ids.T)
            by_gram[-1] = 0
            # One step size for all n-grams: those that many toxic passages share grow fastest.
            slopes = by_gram[:, None] * model.weights, miss @ bags, miss.sum()
            for k, slope in enumerate(slopes):
                moments[k] += float(np.square(slope).max())
            model.embeddings += (10.0 * slopes[0] / np.sqrt(moments[0])).astype(np.float32)
            model.weights += (0.1 * slopes[1] / np.sqrt(moments[1])).astype(np.float32)
            model.bias += float(1.0 * slopes[2] / np.sqrt(moments[2]))
    return model


def text_scores(texts: pa.Array, model: ToxicityModel, known: WordValues) -> np.ndarray:
    """Toxicity between 0 and 1 for each text; null texts and texts without words score 0."""
    scores = np.zeros(len(texts))
    for first, parts, starts in known.rows(texts):
        if parts is None:
            continue
        filled = np.flatnonzero(np.diff(starts))
        odds, _, begin = passage_odds(parts, np.append(starts[filled], starts[-1]), model.bias)
        scores[first + filled] = 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(odds, begin), -30, 30)))
    return scores


def toxicity_of(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The toxicity score of each text, from 0 to 1; 0 for null texts and texts without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordValues(shared.value.word_parts)
        for texts in columns:
            yield pa.array(text_scores(texts, shared.value, known), pa.float64())

    return score(text)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                       text_col: str = "text", per_label: int = 2000, max_chars: int = 20_000) -> ToxicityModel:
    """Fit on up to about ``per_label`` labelled texts of either label (see ``labelled_texts`` for the sampling)."""
    texts, toxic = labelled_texts(docs, labels, label_col, per_label, max_chars, id_col, text_col)
    return fit(texts, toxic)
