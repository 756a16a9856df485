"""Byte-pair encoding and decoding with a word-level vocabulary file.

Text is normalized and cut into words as the vocabulary file says. A word starts as a doubly linked list of
symbols. All neighbouring pairs that can merge wait in a priority queue by merge rank; each merge relinks its
neighbours and queues the new pairs, and entries whose symbols have changed since are skipped. That takes
n log n steps for n symbols, however long the word.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfold.llm.recent import Recent
from ledgerfold.llm.text import chunks, joined, row_slices

_SPACE = regex.compile(r"\p{White_Space}+")
_SLICE = 1 << 20  # text bytes encoded at a time; their ids and decoded text take several times as much


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself if printable, else the next one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordBpe:
    """Encoder and decoder for a vocabulary with word-end marks, built from the vocabulary file's text."""

    def __init__(self, definition: str, remember: int = 100_000):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: token for token, i in (self.vocabulary | self.special).items()}
        self.tokens = np.array([self.names.get(i, "") for i in range(max(self.names, default=-1) + 1)], object)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = _byte_letters()
        self.known, self.known_chunks = Recent(remember), Recent(remember // 2)
        # All tokens' names and decimal ids after a space each, to be joined for a whole column of texts.
        self.spaced_names = pa.array([f" {t}".encode() for t in self.tokens], pa.large_binary())
        self.spaced_ids = pa.array([b" %d" % i for i in range(len(self.tokens))], pa.large_binary())

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges to one word's symbols, lowest rank first, leftmost first among equals."""
        size = len(symbols)
        before, after = list(range(-1, size - 1)), [*range(1, size), -1]
        queue = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                 if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(queue)
        symbols = list(symbols)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if right < 0 or symbols[left] != pair[0] or symbols[right] != pair[1]:
                continue  # stale: one of the two has been merged since
            symbols[left], symbols[right] = pair[0] + pair[1], ""
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b >= 0 and (rank := self.ranks.get((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(queue, (rank, a, (symbols[a], symbols[b])))
        return [s for s in symbols if s]

    def _word(self, word: str) -> bytes:
        symbols = [self.letters[b] for b in word.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.end
        return np.array([self.vocabulary[s] for s in self.merge(symbols)], np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text. Names of special tokens in the text become those tokens."""
        out = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], np.int32).tobytes())
                continue
            # Letters are lower-cased one by one, so a capital sigma never becomes the word-final form.
            part = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            words = self.words.findall(_SPACE.sub(" ", part).lower())
            for word in self.known.missing(set(words)):
                self.known[word] = self._word(word)
            out += map(self.known.__getitem__, words)
        return np.frombuffer(b"".join(out), np.int32)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts of a column, and where each text's begin (one more entry than texts).

        No word reaches over a space or line break, so texts are encoded in chunks, each distinct one once.
        """
        found, starts = chunks(texts)
        distinct = found.dictionary.to_pylist()
        new = self.known_chunks.missing(set(distinct))
        plain = {c: w.lower() for c in new if (w := c.strip(" \n")).isascii() and w.isalpha()}  # one word each
        for word in self.known.missing(set(plain.values())):
            self.known[word] = self._word(word)
        self.known_chunks.update((c, self.known[w]) for c, w in plain.items())
        self.known_chunks.update((c, self.encode(c).tobytes()) for c in new if c not in plain)
        values = pa.array(map(self.known_chunks.__getitem__, distinct), pa.large_binary())
        rows = joined(values.take(found.indices), starts)
        return np.frombuffer(b"".join(rows), np.int32), np.cumsum([0, *map(len, rows)]) // 4

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of the ids, joined by spaces; word-end marks and special tokens stay."""
        return " ".join(self.tokens[ids].tolist())


def _spaced(names: pa.Array, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Per text, the names of its ids joined by spaces."""
    return [row[1:] for row in joined(names.take(pa.array(ids)), starts)]


@lru_cache(maxsize=1)
def _loaded(definition: str, remember: int) -> WordBpe:
    return WordBpe(definition, remember)


def _sliced(spark: SparkSession, docs: DataFrame, vocabulary_file: str, text_col: str, results: dict[str, str],
            values: Callable[[WordBpe, np.ndarray, np.ndarray], list[pa.Array]], size: int,
            remember: int) -> DataFrame:
    """``docs`` without its text column but with ``results``, computed from the token ids of a slice of texts at a time.

    Encoding and decoding share one Python worker and its vocabulary, and only a slice's results are held at once.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if c not in (text_col, *results)]
    names = [*kept, *results]
    input_columns = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text_col).alias("text to encode"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared.value, remember)
        for batch in batches:
            texts = batch.column(len(kept))
            for rows in row_slices(texts, size=size):
                new = values(bpe, *bpe.encode_all(texts[rows]))
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[rows] for k in range(len(kept))), *new], names)

    schema = T.StructType([*input_columns.schema.fields[:-1], *T.StructType.fromDDL(
        ", ".join(f"`{c}` {kind}" for c, kind in results.items())).fields])
    return input_columns.mapInArrow(encode, schema)


def tokenized(spark: SparkSession, docs: DataFrame, vocabulary_file: str, text_col: str = "text",
              ids_col: str = "token_ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with its texts replaced by their token ids and the text these decode to; other columns stay.

    Both are empty for null texts and texts without tokens.
    """
    def values(bpe: WordBpe, ids: np.ndarray, starts: np.ndarray) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)),
                pa.array(_spaced(bpe.spaced_names, ids, starts), pa.binary()).cast(pa.string())]

    return _sliced(spark, docs, vocabulary_file, text_col, {ids_col: "array<int>", decoded_col: "string"}, values,
                   size=_SLICE, remember=100_000)


def token_digests(spark: SparkSession, docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with its texts replaced by ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, to compare tokenizers by.

    The first digest is over the decimal ids joined by spaces, the second over the decoded text.
    """
    def values(bpe: WordBpe, ids: np.ndarray, starts: np.ndarray) -> list[pa.Array]:
        digests = (pa.array([sha256(t).hexdigest() for t in _spaced(names, ids, starts)], pa.string())
                   for names in (bpe.spaced_ids, bpe.spaced_names))
        return [pa.array(np.diff(starts), pa.int64()), *digests]

    # Digests are short, which leaves room for larger slices and more remembered words.
    return _sliced(spark, docs, vocabulary_file, text_col,
                   {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, values,
                   size=16 * _SLICE, remember=400_000)
