"""Language identification by a linear-chain conditional random field over words.

Each word gets a score per language from its prefixes, suffixes, inner n-grams and lexicon entry; learned
transitions say how likely the language changes from one word to the next. Forward-backward turns both into the
probability of every language for every word, so text that switches language is labelled word by word. A text's
language is the one with the largest expected share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.samples import labelled_texts
from ledgerfold.llm.subwords import Subwords, WordValues
from ledgerfold.llm.text import split_words

UNKNOWN = "und"
_FEATURES = Subwords(sizes=(1, 2, 3, 4), buckets=1 << 16)
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Languages, a weight per feature bucket and language, and a score per pair of neighbouring languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: list[bytes]) -> np.ndarray:
        ids, starts = _FEATURES.ids(words)
        return np.add.reduceat(sum(self.weights[column] for column in ids.T), starts)


def messages(emissions: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of each word, each scaled to sum to 1, for all rows side by side.

    ``starts`` says where each row's words begin. Step t handles word t of every row that is long enough. The
    forward message includes the word's own score, the backward message does not.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = starts[:-1][order], lengths[order]
    local = np.exp(emissions - emissions.max(1, keepdims=True))
    step = np.exp(transitions - transitions.max())
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    flat = np.full((len(begin), local.shape[1]), 1 / local.shape[1], local.dtype)
    forward, back = np.empty_like(local), np.empty_like(local)
    message = flat
    for t, n in enumerate(active):
        at = begin[:n] + t
        message = (message[:n] @ step) * local[at]
        message /= message.sum(1, keepdims=True)
        forward[at] = message
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        back[at] = flat[:n]
        message = (local[at] * flat[:n]) @ step.T
        flat[:n] = message / message.sum(1, keepdims=True)
    return forward, back


def marginals(emissions: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each label for each word."""
    forward, back = messages(emissions, starts, transitions)
    forward *= back
    return forward / forward.sum(1, keepdims=True)


def fit(texts: list[str], languages: list[str], window: int = 16, rounds: int = 30, per_text: int = 3,
        seed: int = 7) -> LanguageModel:
    """Fit the field by gradient ascent on passages of ``window`` words.

    A third of the passages join halves in two languages, so that the transitions learn what a switch looks like.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    number = {name: i for i, name in enumerate(names)}
    passages, gold = [], []
    for text, name in zip(texts, languages, strict=True):
        words = split_words(text)
        for _ in range(min(per_text, 1 + len(words) // window) if words else 0):
            at = int(rng.integers(0, max(1, len(words) - window + 1)))
            piece = words[at:at + window]
            passages.append([piece[i % len(piece)] for i in range(window)])
            gold.append([number[name]] * window)
    if not passages:
        return LanguageModel([], np.zeros((1, 1), np.float32), np.zeros((1, 1), np.float32))
    half = window // 2
    for i, j in rng.integers(0, len(passages), (len(passages) // 2, 2)):
        passages.append(passages[i][:half] + passages[j][half:])
        gold.append(gold[i][:half] + gold[j][half:])
    words = sorted({w for p in passages for w in p})
    index = {w: i for i, w in enumerate(words)}
    chain = np.array([[index[w] for w in p] for p in passages]).ravel()
    truth = np.eye(len(names), dtype=np.float32)[np.array(gold).ravel()]
    starts = np.arange(0, len(chain) + 1, window)
    ids, begin = _FEATURES.ids([w[:64] for w in words])
    lengths = np.diff(np.append(begin, len(ids)))
    weights = np.zeros((_FEATURES.buckets + 1, len(names)), np.float32)
    change = np.zeros((len(names), len(names)), np.float32)
    moments = [np.zeros_like(weights), np.zeros_like(change)]
    inner = np.arange(len(chain) - 1) % window != window - 1
    observed = truth[:-1][inner].T @ truth[1:][inner]
    for _ in range(rounds):
        emissions = np.add.reduceat(sum(weights[column] for column in ids.T), begin)[chain]
        ahead, back = messages(emissions, starts, change)
        found = ahead * back
        found /= found.sum(1, keepdims=True)
        by_word = np.stack([np.bincount(chain, d, len(words)) for d in (truth - found).T], 1).astype(np.float32)
        spread = np.repeat(by_word, lengths, 0)
        grad = np.stack([sum(np.bincount(column, d, _FEATURES.buckets + 1) for column in ids.T) for d in spread.T], 1)
        grad[-1] = 0
        # Expected switches under the current field, from the joint probability of neighbouring words.
        local = np.exp(emissions - emissions.max(1, keepdims=True)) * back
        joint = ahead[:-1][inner, :, None] * np.exp(change) * local[1:][inner, None, :]
        joint /= joint.sum((1, 2), keepdims=True)
        for value, slope, moment, rate in ((weights, grad - 0.01 * weights, moments[0], 0.2),
                                           (change, observed - joint.sum(0), moments[1], 0.2)):
            moment += slope.astype(np.float32) ** 2
            value += rate * slope.astype(np.float32) / np.sqrt(moment + 1e-6)
    return LanguageModel(names, weights, change)


def main_languages(texts: pa.Array, model: LanguageModel, known: WordValues) \
        -> tuple[list[str], list[float]]:
    """Each text's language and its share of the words; ``known`` remembers the scores of words between calls."""
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    if not model.languages:
        return names, scores
    for first, emissions, starts in known.rows(texts):
        if emissions is None:
            continue
        filled = np.flatnonzero(np.diff(starts))
        shares = np.add.reduceat(marginals(emissions, starts, model.transitions), starts[filled])
        shares /= np.diff(starts)[filled, None]
        for row, share, best in zip((first + filled).tolist(), shares, shares.argmax(1).tolist(), strict=True):
            if _LETTER.search(texts[row].as_py()):
                names[row], scores[row] = model.languages[best], float(min(1.0, share[best]))
    return names, scores


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct (``lang``, ``score``) for each text: its main language and that language's share of the words.

    Null texts and texts without a letter give ``und`` and 0. Ties go to the alphabetically first language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordValues(shared.value.emissions)
        for texts in columns:
            names, scores = main_languages(texts, shared.value, known)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    return predict(text)


def fit_language_model(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                       per_language: int = 800, max_chars: int = 20_000) -> LanguageModel:
    """Fit on about ``per_language`` labelled documents of each language; no labelled row gives an empty model."""
    texts, names = labelled_texts(docs, docs.filter(F.col(text_col).isNotNull()), lang_col, per_language, max_chars,
                                  id_col, text_col)
    return fit(texts, names)
