"""Exact Jaccard similarity grouping of texts by a size-aware join over word shingles.

Two texts belong together when their sets of distinct word shingles have a Jaccard similarity of at least
``percent``. Texts with equal sets form one class, found by a fingerprint of the set. Classes meet through
signatures taken from the first few shingles of each set in one fixed order, common shingles last:

* small sets emit every pair (a subset of fixed size two) of a slightly longer prefix, so that two sets only meet
  when they share two shingles;
* large sets emit single shingles, which act as inverted lists.

The size that separates them is chosen by cost from the sizes at hand. Sets just above the boundary emit both.
In a signature's list every class is first compared with one hub. Lists that still hold several components after
that are compared pair by pair when they are short. Longer ones are first split by what their members do not have in
common (see ``_split``), so a large group of loosely alike texts costs a few comparisons per member, not one per pair.
Most pairs meet by chance; a few bits of each set rule them out before any text is fetched (see ``_near``). All
comparisons are exact, on the texts themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.components import connected_components
from ledgerfold.llm.text import BLANK_SEPARATED, distinct_sets, mix, row_slices, shingles, word_hashes
from ledgerfold.session import run_dir

_COMMON = 8  # a shingle in more classes than this goes to the end of the order ...
_MOST_COMMON = 1_000_000  # ... unless more shingles than this would: then the bar is raised
_SHORT = 512  # the members of a crowd of up to this many are compared one by one
_BITS = [f"b{i}" for i in range(8)]  # 64 bits each
_CENTRE_OF = 9  # texts from which a crowd's typical set is made


def _overlap(size: int | np.ndarray, percent: int):
    """The fewest shingles that a set of this size shares with any set it is linked to."""
    return -(-size * percent // 100)


def _parities(row: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's shingles fall on each bit, eight to a byte; no fewer bits than shingles."""
    size = max(64 * len(_BITS), 1 << max(len(row) - 1, 0).bit_length())
    odd = np.bincount((row & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8))


def _folded(parities: np.ndarray, size: int) -> np.ndarray:
    """The same parities on fewer bits, ``size`` bytes of them."""
    return np.bitwise_xor.reduce(parities.reshape(-1, size))


def _near(percent: int) -> Column:
    """Whether sets ``x`` and ``y`` (``n`` and ``bits``) can reach the similarity, by their sizes and parities.

    Every bit in which the parities differ stands for at least one shingle that only one of the two sets has.
    """
    apart = sum(F.bit_count(F.col(f"x.bits.{b}").bitwiseXOR(F.col(f"y.bits.{b}"))) for b in _BITS)
    return (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent) & (
        apart * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent))


def _sketches(percent: int, words: int, table: bytes):
    """Per text: set size, a fingerprint of the set, its parities, and its lowest-hashed shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                sizes, prints, parities, low = [], [], [], []
                for row in distinct_sets(*shingles(*word_hashes(part.column("text"), table), words)):
                    n = len(row)
                    sizes.append(n)
                    prints.append(int(mix(row + np.uint64(n)).sum().astype(np.int64)))
                    parities.append(_parities(row))
                    low.append(row[:max(2 * (n - _overlap(n, percent) + 2) + 16, min(n, 64))].astype(np.int64))
                ends = np.cumsum([0, *map(len, low)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(low)))
                bits = np.array([_folded(p, 8 * len(_BITS)).view(np.int64) for p in parities])
                bits = pa.StructArray.from_arrays([pa.array(b) for b in bits.T], _BITS)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int32()), pa.array(prints, pa.int64()), bits,
                     pa.array([p.tobytes() for p in parities], pa.binary()), lists],
                    ["id", "n", "print", "bits", "parities", "low"])
    return run


def _whole_sets(words: int, table: bytes):
    """Like the sketches, with every shingle of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                sets = list(distinct_sets(*shingles(*word_hashes(part.column("text"), table), words)))
                lists = pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([len(s) for s in sets], pa.int32()),
                                                  lists], ["id", "n", "low"])
    return run


def _prefixes(common: Broadcast, percent: int, complete: bool):
    """The first shingles of each set: others by hash, then common ones. Sets whose sketch is too short say so."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = common.value
        for batch in batches:
            out, short = [], []
            for n, low in zip(batch.column("n").to_numpy(), batch.column("low"), strict=True):
                low = low.values.to_numpy()
                want = int(n - _overlap(n, percent) + 2)
                where = np.minimum(np.searchsorted(last, low), max(len(last) - 1, 0))
                known = last[where] == low if len(last) else np.zeros(len(low), bool)
                other = low[~known]
                short.append(not complete and len(other) < want and len(low) < n)
                out.append(np.concatenate([other, low[known]])[:want] if not short[-1] else low[:0])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n"), pa.array(short, pa.bool_()),
                                              pa.array(out, pa.list_(pa.int64()))], ["id", "n", "short", "prefix"])
    return run


def _possible(percent: int):
    """Drop pairs that cannot reach the similarity, judged like in ``_near`` by all their parities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sizes = zip(batch.column("n_a").to_pylist(), batch.column("n_b").to_pylist(), strict=True)
            for (n, m), a, b in zip(sizes, batch.column("bits_a"), batch.column("bits_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint8) for x in (a, b))
                size = min(len(a), len(b))
                apart = int(np.bitwise_count(_folded(a, size) ^ _folded(b, size)).sum())
                keep.append(apart * (100 + percent) <= (n + m) * (100 - percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _typical_set(words: int, table: bytes):
    """The shingles that most of a crowd's chosen texts have."""
    def run(texts: pa.Table) -> pa.Table:
        sets = [row for part in texts.column("text").chunks
                for row in distinct_sets(*shingles(*word_hashes(part, table), words))]
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        centre = values[2 * counts > len(sets)].astype(np.int64)
        return pa.table({"crowd": texts.column("crowd")[:1], "centre": pa.array([centre], pa.list_(pa.int64()))})
    return run


def _differences(percent: int, words: int, table: bytes):
    """Where each text departs from its crowd's typical set, as keys of smaller crowds, and how far it does.

    ``far`` orders the members: two of them can only be linked without a common departure if theirs add up to 0 or
    less. Of ``d`` departures, a linked text shares all but ``most``, so the first ``most`` + 1 are enough.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                sets = distinct_sets(*shingles(*word_hashes(part.column("text"), table), words))
                far, keys = [], []
                crowds = part.column("crowd").to_numpy().view(np.uint64)
                for row, crowd, centre in zip(sets, crowds, part.column("centre"), strict=True):
                    n = len(row)
                    apart = np.setxor1d(row, centre.values.to_numpy().view(np.uint64), assume_unique=True)
                    most = (100 - percent) * (n + 100 * n // percent) // (100 + percent)
                    far.append((100 + percent) * len(apart) - (100 - percent) * n)
                    keys.append(mix(apart[:most + 1] ^ mix(np.array([crowd]))).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("crowd", "id", "own", "n")), pa.array(far, pa.int64()),
                     pa.array(keys, pa.list_(pa.int64()))], ["crowd", "id", "own", "n", "far", "keys"])
    return run


def _similar(percent: int, words: int, table: bytes):
    """Keep the pairs whose texts reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch.column("text_a"), batch.column("text_b")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                left, right = (distinct_sets(*shingles(*word_hashes(part.column(c), table), words))
                               for c in ("text_a", "text_b"))
                keep = []
                for a, b in zip(left, right, strict=True):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest set size for which pairs of prefix shingles cost less than single ones.

    A signature row costs 1. A single shingle also meets chance partners, more of them the more sets there are;
    pairs of shingles hardly ever do.
    """
    total = sum(sizes.values())
    chance = 1 + math.log10(1 + total) / 4
    best, cost, least = 0, 0.0, 0.0
    for size in sorted(sizes):
        prefix = size - int(_overlap(size, percent)) + 1
        cost += sizes[size] * (prefix * (prefix + 1) / 2 - chance * prefix)
        if cost <= least:
            best, least = size, cost
    return best


def _signatures(percent: int, boundary: int) -> Column:
    """All signatures of a set, from its prefix."""
    prefix, n = F.col("prefix"), F.col("n")
    pairs = F.flatten(F.transform(prefix, lambda a, i: F.transform(
        F.slice(prefix, i + 2, F.size(prefix)), lambda b: F.xxhash64(F.least(a, b), F.greatest(a, b)))))
    single = F.slice(prefix, 1, F.greatest(F.size(prefix) - 1, F.lit(1)))
    none = F.array().cast("array<bigint>")
    return F.concat(F.when(n * percent <= boundary * 100, pairs).otherwise(none),
                    F.when(n > boundary, single).otherwise(none))


def _split(crowds: DataFrame, source: DataFrame, linked: Callable[[DataFrame, str], DataFrame],
           stored: Callable[[str, DataFrame], DataFrame], level: int, percent: int, words: int,
           table: bytes) -> tuple[DataFrame, DataFrame]:
    """Smaller crowds in which all links of ``crowds`` that are still unknown can be found, and the links found here.

    A crowd's typical set holds the shingles that most of a few members have. Every member is compared with the one
    closest to it. Two texts that are linked, one of them not to that member, must depart from the typical set in a
    common shingle: otherwise their departures add up to more than linked texts may differ. So only members with a
    common departure still have to meet, and by the choice of the set few members share any one. The typical set
    decides only how fast crowds shrink, never which links are found.
    """
    chosen = crowds.groupBy("crowd", F.pmod(F.xxhash64("id", "crowd"), F.lit(_CENTRE_OF)).alias("place")).agg(
        F.min("id").alias("id")).select("crowd", "id")
    texts = chosen.join(source, "id").groupBy("crowd", "id").agg(F.min("text").alias("text"))
    centres = stored(f"centres-{level}", texts.groupBy("crowd").applyInArrow(
        _typical_set(words, table), "crowd long, centre array<long>"))
    known = crowds.select("crowd", "id", "own", "n").join(source, "id").join(centres, "crowd")
    apart = stored(f"departures-{level}", known.mapInArrow(
        _differences(percent, words, table), "crowd long, id long, own long, n int, far long, keys array<long>"))

    closest = apart.groupBy("crowd").agg(F.min(F.struct("far", "id", "own")).alias("mid"))
    closest = closest.select("crowd", F.col("mid.id").alias("mid"), F.col("mid.own").alias("mid_own"))
    pairs = apart.join(closest, "crowd").filter("own <> mid_own").select(
        F.least("id", "mid").alias("a"), F.greatest("id", "mid").alias("b")).distinct()
    links = stored(f"links-{level}", linked(pairs, f"pairs-{level}"))
    both = links.select("a", "b").union(links.select("b", "a")).distinct().toDF("id", "mid").withColumn("met", F.lit(True))
    placed = apart.join(closest, "crowd").join(both, ["id", "mid"], "left").select(
        F.explode("keys").alias("crowd"), "id", "n",
        F.when(F.col("met"), F.col("mid_own")).otherwise(F.col("own")).alias("own"))
    return placed, links


def similarity_groups(spark: SparkSession, docs: DataFrame, percent: int = 80, words: int = 5,
                      id_col: str = "doc_id", text_col: str = "text", table: bytes = BLANK_SEPARATED) -> DataFrame:
    """(``id``, ``n_shingles``, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest id reachable through links. A text with fewer than ``words`` words is one
    shingle, its whole sequence; null texts and texts without words have no shingles and are linked with nothing.
    Rows with a null id are linked with nothing. Rows that repeat an id are one node: a link of any of its texts
    counts. Other columns of ``docs`` are not read.
    """
    folder = run_dir(spark, "similarity-groups")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    bits = ", ".join(f"{b}: long" for b in _BITS)
    sketches = stored("sketches", source.mapInArrow(
        _sketches(percent, words, table),
        f"id long, n int, print long, bits struct<{bits}>, parities binary, low array<long>"))
    # One class per distinct set; its smallest id stands for it.
    member = sketches.select("id", "n", "print")
    known = member.filter("n > 0 and id is not null")
    classes = stored("classes", known.groupBy("n", "print").agg(F.min("id").alias("class_id")))
    ids = classes.select(F.col("class_id").alias("id"), "n", "print")
    heads = stored("heads", sketches.join(ids, ["id", "n", "print"]).dropDuplicates(["id", "n", "print"])
                   .select("id", "n", "bits", "parities", "low"))

    counts = heads.select(F.explode("low").alias("s")).groupBy("s").count().filter(F.col("count") > _COMMON)
    counts = stored("counts", counts)
    bar = _COMMON
    while counts.filter(F.col("count") > bar).count() > _MOST_COMMON:
        bar *= 4
    common = np.sort(np.array(counts.filter(F.col("count") > bar).select("s").toArrow().column("s")
                              .to_numpy(), np.int64))
    shared = spark.sparkContext.broadcast(common)
    schema = "id long, n int, short boolean, prefix array<long>"
    first = stored("prefixes", heads.mapInArrow(_prefixes(shared, percent, False), schema))
    # Stored by themselves, so that Spark knows how few they are and need not move all texts to find theirs.
    missing = stored("missing", first.filter("short").select("id").distinct())
    whole = source.join(missing, "id").mapInArrow(_whole_sets(words, table), "id long, n int, low array<long>")
    whole = stored("late-prefixes", whole.mapInArrow(_prefixes(shared, percent, True), schema))
    prefixes = first.filter("not short").union(whole)
    boundary = _boundary({r["n"]: r["count"] for r in classes.filter(F.col("n") <= 1000).groupBy("n").count()
                         .collect()}, percent)
    posted = prefixes.select("id", "n", F.explode(_signatures(percent, boundary)).alias("s"))
    lists = posted.groupBy("s").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
    posted = stored("lists", posted.join(lists.filter("hub < last").select("s", "hub"), "s"))

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        one, two = (heads.select(F.col("id").alias(end), F.struct("n", "bits").alias(side))
                    for end, side in (("a", "x"), ("b", "y")))
        near = stored(f"near-{name}", pairs.join(one, "a").join(two, "b").filter(_near(percent)).select("a", "b").distinct())
        all_bits = heads.select("id", "n", "parities").join(ends(near), "id")
        known = (near.join(all_bits.toDF("a", "n_a", "bits_a"), "a").join(all_bits.toDF("b", "n_b", "bits_b"), "b")
                 .select("a", "b", "n_a", "n_b", "bits_a", "bits_b"))
        pairs = stored(name, known.mapInArrow(_possible(percent), "a long, b long").distinct())
        text = source.filter("id is not null").join(ends(pairs), "id")
        joined = (pairs.join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b"))
        return joined.select("a", "b", "text_a", "text_b").mapInArrow(_similar(percent, words, table),
                                                                        "a long, b long")

    hubs = posted.filter("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = stored("hub-links", linked(hubs, "hub-pairs"))

    groups = stored("groups", connected_components(spark, links, f"{folder}/first"))

    def crowded(members: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """The crowds (``crowd``, ``id``, ``n``, ``own``) that hold several components: short ones, and all others."""
        several = members.groupBy("crowd").agg(F.count("*").alias("size"), F.min("own").alias("least"),
                                               F.max("own").alias("largest"))
        several = several.filter("least < largest").select("crowd", "size")
        members = stored(name, members.join(several, "crowd"))
        return members.filter(F.col("size") <= _SHORT), members.filter(F.col("size") > _SHORT)

    def across(short: DataFrame) -> DataFrame:
        """Pairs of members of a short crowd that can reach the similarity and are not known to be connected."""
        short = short.join(heads.select("id", "n", "bits"), ["id", "n"])
        one, two = (short.select("crowd", F.struct("id", "n", "own", "bits").alias(side)) for side in ("x", "y"))
        return one.join(two, "crowd").filter("x.id < y.id and x.own <> y.own").filter(_near(percent)).select(
            F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()

    # Lists with the same hub have much the same members: together they are a crowd.
    own = groups.select("id", F.col("component_id").alias("own"))
    members = posted.select(F.col("hub").alias("crowd"), "id", "n").distinct().join(own, "id", "left")
    members = members.select("crowd", "id", "n", F.coalesce("own", "id").alias("own"))
    short, long = crowded(members, "crowds")
    pairs, level = across(short), 0
    while not long.isEmpty():
        level += 1
        members, met = _split(long, source, linked, stored, level, percent, words, table)
        links = links.union(met)
        short, long = crowded(members, f"crowds-{level}")
        pairs = pairs.union(across(short))
    links = links.union(stored("other-links", linked(pairs.distinct(), "other-pairs")))
    groups = connected_components(spark, links, f"{folder}/last")

    of_class = classes.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "n", "print", F.coalesce("component_id", "class_id").alias("component_id"))
    return member.join(of_class, ["n", "print"], "left").select(
        "id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
