"""Token files: one concatenated array of token ids, with document boundaries in Elias-Fano code.

A file holds a JSON header line, the code of the boundaries, the code of the document ids, and the token ids as
little-endian integers of 2 or 4 bytes. Elias-Fano code keeps n ascending numbers below u in about
2 + log2(u / n) bits each: the low bits as they are, the high bits as a bitmap with one bit set per number. Sampled
positions of set bits let any single number be looked up without reading the rest.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.llm.files import new_name, reading, writing
from ledgerfold.llm.recent import Recent
from ledgerfold.llm.text import chunks, joined, row_slices

_EVERY = 256  # a position is kept for each 256th number
_PER_FILE = 1 << 25  # token ids after which a new file begins
_SLICE = 16 << 20  # text bytes encoded at a time


@dataclass
class EliasFano:
    """Ascending numbers from 0 up in near-minimal space."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers, np.uint64)
        n, top = len(numbers), int(numbers[-1]) if len(numbers) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (numbers[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        places = (numbers >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), places[::_EVERY].astype(np.uint32 if len(high) < 2**32 else np.uint64))

    def select(self, i: int) -> int:
        """The i-th number: only the bitmap after the nearest sampled position is scanned."""
        at = int(self.samples[i // _EVERY])
        byte, left = at // 8, i % _EVERY
        window = 64
        while True:
            bits = np.unpackbits(self.high[byte:byte + window], bitorder="little")
            bits[:at % 8] = 0
            ones = np.flatnonzero(bits)
            if len(ones) > left:
                break
            window *= 4
        low = np.unpackbits(self.low[i * self.low_bits // 8:((i + 1) * self.low_bits + 7) // 8], bitorder="little")
        low = low[i * self.low_bits % 8:][:self.low_bits]
        value = sum(int(b) << k for k, b in enumerate(low))
        return (byte * 8 + int(ones[left]) - i) << self.low_bits | value

    def all(self) -> np.ndarray:
        """Every number, decoded at once."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count] - np.arange(self.count)
        low = np.unpackbits(self.low, bitorder="little")[:self.count * self.low_bits].reshape(self.count, self.low_bits)
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) + (low * weights).sum(1, dtype=np.uint64)

    def parts(self) -> tuple[dict, list[bytes]]:
        arrays = [self.low, self.high, self.samples]
        return ({"count": self.count, "low_bits": self.low_bits, "lengths": [a.nbytes for a in arrays],
                 "wide": self.samples.itemsize}, [a.tobytes() for a in arrays])

    @classmethod
    def read(cls, header: dict, file) -> EliasFano:
        low, high, samples = (file.read(n) for n in header["lengths"])
        return cls(header["count"], header["low_bits"], np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8),
                   np.frombuffer(samples, f"<u{header['wide']}"))


class TokenFile:
    """A token file open for reading: any document's ids without reading the others."""

    def __init__(self, file):
        self.file = file
        size = int.from_bytes(file.read(8), "little")
        self.header = json.loads(file.read(size))
        self.ends = EliasFano.read(self.header["ends"], file)
        self.names = EliasFano.read(self.header["names"], file)
        self.first = file.tell()
        self.kind = np.dtype(f"<u{self.header['width']}")

    def document_ids(self) -> list[int | None]:
        """The documents' ids in order; those without an id come first."""
        known = self.names.all().astype(np.int64) + self.header["least"]
        return [None] * self.header["unnamed"] + known.tolist()

    def tokens(self, begin: int, end: int) -> np.ndarray:
        self.file.seek(self.first + begin * self.kind.itemsize)
        return np.frombuffer(self.file.read((end - begin) * self.kind.itemsize), self.kind)

    def document(self, i: int) -> np.ndarray:
        """The token ids of the i-th document."""
        return self.tokens(self.ends.select(i - 1) if i else 0, self.ends.select(i))


def write_token_file(path: str, names: list[int | None], ids: list[bytes], width: int) -> None:
    """Write documents given as their id and their token ids as bytes; ids ascend, missing ones come first."""
    known = np.array([n for n in names if n is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    ends, end_parts = EliasFano.of(np.cumsum([len(x) // width for x in ids])).parts()
    of_names, name_parts = EliasFano.of(known - least).parts()
    header = json.dumps({"ends": ends, "names": of_names, "least": least, "unnamed": len(names) - len(known),
                         "width": width}).encode()
    with writing(path) as out:
        out.write(len(header).to_bytes(8, "little") + header)
        for part in [*end_parts, *name_parts, *ids]:
            out.write(part)


class ChunkEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of chunks it has seen.

    A chunk is white space and the run of other characters after it. The tokenizer never joins a character with a
    space or line break that follows it, so chunks encode alike wherever they stand. Other white space may be
    joined with what follows; texts that hold any go to the tokenizer whole.
    """

    _CHUNK = regex.compile(r"[ \n]*[^ \n]+|[ \n]+")
    _OTHER_SPACE = regex.compile(r"[^\S \n]|[\x1c-\x1f\x85]")

    def __init__(self, definition: str, remember: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 2**16 else 4
        self.known = Recent(remember)

    def _bytes(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, f"<u{self.width}").tobytes() for f in found]

    def _learn(self, found: set[str]) -> None:
        """Make sure that the ids of all these chunks are known; None for those that can't be encoded on their own."""
        new = self.known.missing(found)
        if new:
            self.known.update(zip(new, self._bytes(new), strict=True))
            self.known.update((c, None) for c in new if self._OTHER_SPACE.search(c))

    def encode(self, text: str) -> bytes:
        found = self._CHUNK.findall(text)
        self._learn(set(found))
        try:
            return b"".join(map(self.known.__getitem__, found))
        except TypeError:  # a chunk that can't be encoded on its own
            return self._bytes([text])[0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text of a column, null texts counting as empty. Each distinct chunk is looked up once."""
        found, starts = chunks(texts)
        distinct = found.dictionary.to_pylist()
        self._learn(set(distinct))
        values = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(found.indices)
        out = joined(values, starts)
        unknown = np.concatenate([[0], np.cumsum(values.is_null().to_numpy(zero_copy_only=False))])[starts]
        whole = np.flatnonzero(np.diff(unknown))
        for i, ids in zip(whole, self._bytes(texts.take(pa.array(whole)).to_pylist()), strict=True):
            out[i] = ids
        return out


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ChunkEncoder:
    """The worker's encoder, kept from task to task with what it remembers."""
    return ChunkEncoder(definition)


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document's token ids, closed by ``end_id``, in ascending id order; returns the list of files.

    The list has (``part``, ``number``, ``path``, ``n_documents``, ``n_tokens``); files follow each other by
    ``part`` and ``number``. Null texts count as empty, rows without an id come first, and rows that repeat an id
    stand side by side. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        names, ids, size, number = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            path = new_name(folder, ".tokens")
            write_token_file(path, names, ids, encoder.width)
            row = {"part": TaskContext.get().partitionId(), "number": number, "path": path,
                   "n_documents": len(names), "n_tokens": size}
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()),
                 ("n_tokens", pa.int64())]))

        for batch in batches:
            for rows in row_slices(batch.column("text"), size=_SLICE):
                found = encoder.encode_all(batch.column("text")[rows])
                for name, text_ids in zip(batch.column("id")[rows].to_pylist(), found, strict=True):
                    names.append(name)
                    ids.append(text_ids + end)
                    size += len(ids[-1]) // encoder.width
                    if size >= _PER_FILE:
                        yield closed()
                        names, ids, size, number = [], [], 0, number + 1
        if names:
            yield closed()

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    listing = ordered.mapInArrow(write, "part int, number int, path string, n_documents long, n_tokens long")
    listing.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_documents(files: DataFrame) -> DataFrame:
    """(``id``, ``start``, ``n_tokens``, ``ids_crc32``) of every document, read back from token files.

    ``start`` counts the token ids of all documents before it; the checksum is over the ids as 4-byte integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with reading(row["path"]) as raw:
                    file = TokenFile(raw)
                    names, start = file.document_ids(), 0
                    for i in range(0, len(names), 1000):
                        ends = np.array([start, *map(file.ends.select, range(i, min(i + 1000, len(names))))])
                        ids = file.tokens(start, int(ends[-1])).astype("<u4")
                        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - start, ends[1:] - start)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names[i:i + 1000], pa.int64()), pa.array(ends[:-1] + row["before"]),
                             pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                            ["id", "start", "n_tokens", "ids_crc32"])
                        start = int(ends[-1])

    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return placed.repartition("path").mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")
