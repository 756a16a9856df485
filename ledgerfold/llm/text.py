"""Words, word hashes and shingles of Arrow text columns, computed on whole columns at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of UTF-8 text after lower-casing A-Z. Every byte from 0x80 up belongs to a word.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Words are runs of ASCII letters, digits and non-ASCII characters; everything else becomes a space.
ALNUM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _LOWER)
# Words are runs of anything but ASCII white space.
BLANK_SEPARATED = bytes(32 if b in b" \t\n\v\f\r" else b for b in _LOWER)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SEGMENT = 1 << 21


def split_words(text: str | bytes | None, table: bytes = ALNUM) -> list[bytes]:
    """The lower-cased words of one text as UTF-8 bytes; none for a null text."""
    if text is None:
        return []
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text
    return data.translate(table).split()


def row_slices(*columns: pa.Array, size: int = 4 << 20) -> Iterator[slice]:
    """Rows in runs of about ``size`` text bytes over all columns (at least one row), to bound working memory."""
    ends = sum(np.cumsum(pc.binary_length(c.fill_null("")).to_numpy()) for c in columns)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        upto = max(first + 1, int(np.searchsorted(ends, before + size)))
        yield slice(first, upto)
        first = upto


def chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Every text cut before each run of spaces and line breaks, and where each row's chunks start (one more entry).

    Joined again, a text's chunks are the text. Null and empty texts have none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, int)
    if offsets[-1] == offsets[0]:
        return pa.array([], pa.large_string()).dictionary_encode(), np.zeros(len(offsets), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space = (data == 32) | (data == 10)
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first)
    cuts = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, cuts, pa.py_buffer(data)])
    return found.dictionary_encode(), np.searchsorted(starts, offsets)


def joined(values: pa.Array, starts: np.ndarray) -> list[bytes]:
    """The ``large_binary`` values of each row joined, given where each row's values start; nulls add nothing."""
    if not len(values):
        return [b""] * (len(starts) - 1)
    ends = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset)[starts].tolist()
    data = memoryview(values.buffers()[2] or b"")
    return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _POWERS.get("n", 0) < n:
        size = max(n, _SEGMENT + 4096)
        tables = _powers(_BASE, size), _powers(_INVERSE, size)
        if size > 4 * _SEGMENT:  # one enormous word: not worth keeping
            return tables
        _POWERS.update(n=size, tables=tables)
    return _POWERS["tables"]


def word_hashes(texts: pa.Array, table: bytes = ALNUM) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a text column, and where each row's words start (one more entry than rows).

    Null texts have no words. The text is hashed in segments that end between words, so memory stays bounded
    however long a text is.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    rows = len(texts)
    if not rows:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, rows + 1, 8 * texts.offset)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(rows + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    separator = np.frombuffer(table, np.uint8).copy()
    separator[separator == 32] = 0
    letters = separator[data]
    inside = letters != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(starts, begin + _SEGMENT)))
        end = starts[upto] if upto < len(starts) else len(data)
        up, down = _power_tables(end - begin)
        at = starts[done:upto] - begin
        hashes[done:upto] = np.add.reduceat(letters[begin:end] * up[:end - begin], at) * down[at]
        done = upto
    return mix(hashes), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each row, and where each row's runs start.

    A row with fewer words (but at least one) has one run, its whole sequence; a row without words has none.
    """
    counts = np.diff(starts)
    factors = _powers(_INVERSE, size + 1)[1:]
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        runs += hashes[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(per_row)])
    take = np.arange(begin[-1]) + np.repeat(starts[:-1] - begin[:-1], per_row)
    out = runs[np.minimum(take, max(len(runs) - 1, 0))] if len(runs) else np.zeros(begin[-1], np.uint64)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        words = hashes[starts[row]:starts[row + 1]]
        out[begin[row]] = mix(np.array([(words * factors[:len(words)]).sum() + np.uint64(len(words))], np.uint64))[0]
    return out, begin


def distinct_sets(values: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct values of each row."""
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        row = np.sort(values[begin:end])
        yield row[np.concatenate([[True], row[1:] != row[:-1]])] if len(row) else row
