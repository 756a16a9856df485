"""Hashed character n-grams of words, and per-word values computed once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from ledgerfold.llm.text import mix, split_words

_PIECE = 4096  # a longer word is looked up as the sum of pieces of this many bytes
_SLICE = 8 << 20  # text bytes turned into word lists at a time


class Subwords:
    """Maps words to bucket numbers of their character n-grams (with word-end marks) and of the whole word.

    N-grams that touch a mark are prefixes and suffixes. The whole-word bucket acts as a lexicon entry: words
    never seen in training have a bucket nobody trained. Bucket ``buckets`` stands for "no n-gram here".
    """

    def __init__(self, sizes: tuple[int, ...], buckets: int, whole: bool = True):
        self.sizes, self.buckets, self.whole = sizes, buckets, whole

    def ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(one row of bucket numbers per byte position, first position of each word); words must not be empty."""
        data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        left = np.repeat(starts + lengths, lengths) - np.arange(len(data))  # bytes up to the word's end
        columns = []
        gram = np.zeros(len(data), np.uint64)
        total = np.zeros(len(data), np.uint64)
        for n in range(1, max(self.sizes) + 1):
            shifted = np.zeros(len(data), np.uint64)
            shifted[:len(data) - n + 1] = data[n - 1:]
            gram = gram * np.uint64(0x100000001B3) + shifted
            if n in self.sizes:
                bucket = (mix(gram + np.uint64(n)) % np.uint64(self.buckets)).astype(np.int32)
                columns.append(np.where(left >= n, bucket, self.buckets))
        if self.whole:
            place = np.arange(len(data)) - np.repeat(starts, lengths)
            total = mix(data + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            lexicon = np.full(len(data), self.buckets, np.int32)
            lexicon[starts] = mix(np.add.reduceat(total, starts)) % np.uint64(self.buckets)
            columns.append(lexicon)
        return np.stack(columns, 1), starts


class WordValues:
    """Remembers ``compute(words) -> one row of floats per word`` for up to ``limit`` distinct words."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 300_000):
        self.compute, self.limit = compute, limit
        self.index: dict[bytes, int] = {}
        self.values: np.ndarray | None = None

    def _learn(self, words: list[bytes]) -> None:
        rows = []
        for i in range(0, len(words), 50_000):
            part = words[i:i + 50_000]
            long = {w for w in part if len(w) > _PIECE}
            rows.append(self.compute([w[:_PIECE] for w in part]))
            for w in long:
                rest = [w[k:k + _PIECE] for k in range(_PIECE, len(w), _PIECE)]
                for k in range(0, len(rest), 64):
                    rows[-1][part.index(w)] += self.compute(rest[k:k + 64]).sum(0)
        fresh = np.concatenate(rows)
        if self.values is None:
            self.values = fresh
        else:
            self.values = np.concatenate([self.values[:len(self.index)], fresh])
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words)), strict=True))

    def of(self, words: list[bytes]) -> np.ndarray:
        distinct = set(words)
        new = [w for w in distinct if w not in self.index]
        if new and len(self.index) + len(new) > self.limit:
            self.index, self.values, new = {}, None, list(distinct)
        if new:
            self._learn(new)
        return self.values[np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))]

    def rows(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, values of its words, where each row's words start) for slices of a text column."""
        first, words, ends, size, done = 0, [], [0], 0, []
        count = 0
        for row, text in enumerate(texts):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            at = 0
            while len(data) - at > _SLICE:  # cut an enormous text between words
                cut = max(data.rfind(b" ", at, at + _SLICE), data.rfind(b"\n", at, at + _SLICE))
                cut = cut if cut > at else at + _SLICE
                part = split_words(data[at:cut])
                if part:
                    done.append(self.of(words + part))
                    count, words = count + len(words) + len(part), []
                at = cut
            part = split_words(data[at:] if at else data)
            words += part
            size += len(data)
            ends.append(count + len(words))
            if size >= _SLICE:
                if words:
                    done.append(self.of(words))
                if done:
                    yield first, np.concatenate(done), np.array(ends)
                else:
                    yield first, None, np.array(ends)
                first, words, ends, size, done, count = row + 1, [], [0], 0, [], 0
        if len(ends) > 1:
            if words:
                done.append(self.of(words))
            yield first, np.concatenate(done) if done else None, np.array(ends)
