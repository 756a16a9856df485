"""Find short benchmark items inside long documents by size-partitioned MinHash containment search.

Items are partitioned by their number of word shingles into sizes that double. For each partition a document is
covered by overlapping windows a little longer than its items, because the similarity of an item with a window of
its own size is high wherever it sits, while its similarity with a whole long document is next to nothing. A
window is a candidate for an item when at least one of their MinHash values agrees. Candidates are then verified:
the share of the item's distinct shingles that the document holds is computed exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.text import ALNUM, mix, row_slices, shingles, word_hashes

HASHES = 32  # an item that a document holds to 80 percent is missed with a chance of about 1 in 100,000
_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_HIGHEST = np.uint64(2**64 - 1)
MATCHES = "array<struct<item_id: bigint, n_shingles: int, n_found: int>>"


@dataclass
class Partition:
    """Distinct sets with the same shingle length and about the same size, and the ids of the items with each set."""

    words: int
    size: int
    ids: list[list[int]]
    sets: list[np.ndarray]

    def __post_init__(self):
        least = np.array([[(s * m).min() for s in self.sets] for m in _MULTIPLIERS])
        self.order = np.argsort(least, 1, kind="stable")
        self.least = np.take_along_axis(least, self.order, 1)


def partitions(items: list[tuple[int, str]], words: int = 5) -> list[Partition]:
    """Items grouped for the search. Items with fewer than ``words`` words are one shingle of their own length.

    Items without words can't be found and are left out. Items with equal sets are searched for once.
    """
    groups: dict[tuple[int, int], dict[bytes, tuple[list[int], np.ndarray]]] = {}
    for item_id, text in sorted(set(items)):
        hashes, starts = word_hashes(pa.array([text]), ALNUM)
        if len(hashes):
            run = min(words, len(hashes))
            found = np.unique(shingles(hashes, starts, run)[0])
            size = 1 << (len(found) - 1).bit_length()
            ids, _ = groups.setdefault((run, size), {}).setdefault(found.tobytes(), ([], found))
            if item_id not in ids[-1:]:
                ids.append(item_id)
    return [Partition(run, size, [i for i, _ in same.values()], [s for _, s in same.values()])
            for (run, size), same in sorted(groups.items())]


def _candidates(values: np.ndarray, parts: list[Partition]) -> set[tuple[int, int, int, int]]:
    """(partition, item, first and last place of the window) wherever a MinHash value agrees."""
    out = set()
    for k, multiplier in enumerate(_MULTIPLIERS):
        level, width = values * multiplier, 1
        for p, part in enumerate(parts):  # sizes ascend, so each level comes from the one before
            while width < part.size // 4:
                level = np.append(level, _HIGHEST) if len(level) % 2 else level
                level, width = np.minimum(level[::2], level[1::2]), 2 * width
            count = part.size // width + 1
            padded = np.append(level, np.full(count - 1, _HIGHEST))
            least = padded[:len(level)].copy()
            for i in range(1, count):
                np.minimum(least, padded[i:i + len(level)], out=least)
            place = np.searchsorted(part.least[k], least)
            hit = np.flatnonzero(part.least[k][np.minimum(place, len(part.ids) - 1)] == least)
            for window in hit.tolist():
                for at in range(place[window], len(part.ids)):
                    if part.least[k][at] != least[window]:
                        break
                    out.add((p, int(part.order[k][at]), window * width, (window + count) * width))
    return out


def find_items(texts: pa.Array, parts: list[Partition], percent: int) -> list[list[dict]]:
    """For each text, the items of which it holds at least ``percent`` of the distinct shingles."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for rows in row_slices(texts):
        hashes, starts = word_hashes(texts[rows], ALNUM)
        for run in sorted({p.words for p in parts}):
            same = [p for p in parts if p.words == run]
            values, begin = shingles(hashes, starts, run)
            checked = set()
            for p, item, left, right in _candidates(values, same) if len(values) else ():
                for row in range(np.searchsorted(begin, left, "right") - 1, np.searchsorted(begin, right)):
                    if row < len(begin) - 1 and (row, p, item) not in checked:
                        checked.add((row, p, item))
                        wanted = same[p].sets[item]
                        n = int(np.isin(wanted, values[begin[row]:begin[row + 1]]).sum())
                        if 100 * n >= percent * len(wanted):
                            found[rows.start + row] += [{"item_id": i, "n_shingles": len(wanted), "n_found": n}
                                                        for i in same[p].ids[item]]
    return [sorted(row, key=lambda m: m["item_id"]) for row in found]


def _search(shared: Broadcast, percent: int) -> Callable[[Column], Column]:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("n_shingles", pa.int32()), ("n_found", pa.int32())]))

    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(find_items(texts, shared.value, percent), kind)

    return search


def matches_of(spark: SparkSession, text: Column, benchmark: DataFrame, percent: int = 80, words: int = 5,
               id_col: str = "item_id", text_col: str = "text", block: int = 20_000) -> Column:
    """The benchmark items that each text holds, as an array of (``item_id``, ``n_shingles``, ``n_found``).

    Null texts, and texts that hold no item, give an empty array. Benchmark rows with a null id or text are
    ignored. The benchmark is taken in blocks of about ``block`` items, each searched for in every text, so what is
    sent to executors at a time stays bounded.
    """
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    total, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-total // block), -(-chars // (block * 1000)))
    found = []
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        shared = spark.sparkContext.broadcast(partitions([(r["id"], r["text"]) for r in rows], words))
        found.append(_search(shared, percent)(text))
    return found[0] if blocks == 1 else F.concat(*found)
