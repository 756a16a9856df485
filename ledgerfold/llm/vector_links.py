"""Link near-duplicate vectors by counting collisions on many one-dimensional projections.

Two close vectors land close to each other on almost every random direction; others do so on few. Within a group,
the vectors are sorted along each direction, and every vector counts which others fall into the window around it.
Pairs with enough collisions, a number calibrated for the wanted recall at the similarity bar, are then verified by
their cosine in double precision.

Identical vectors are compared once for all. Groups are cut into blocks, and every pair of blocks is one piece of
work of bounded size, which returns a count per vector and a spanning set of links instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.components import connected_components
from ledgerfold.session import run_dir

DIRECTIONS = 32
WINDOW = 1.5  # half width, in standard deviations of a pair right at the similarity bar


def least_collisions(recall: float, directions: int = DIRECTIONS, window: float = WINDOW) -> int:
    """The largest count that a pair right at the similarity bar reaches with at least this probability."""
    hit = math.erf(window / math.sqrt(2))
    missed = 0.0
    for count in range(directions + 1):
        missed += math.comb(directions, count) * hit**count * (1 - hit)**(directions - count)
        if missed > 1 - recall:
            return count
    return directions


def close_pairs(left: np.ndarray, right: np.ndarray, similarity: float, recall: float = 0.999999) \
        -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``left``, in ``right``) of unit vectors whose cosine is at least ``similarity``."""
    width = left.shape[1]
    directions = np.random.default_rng(5).normal(size=(width, DIRECTIONS))
    directions /= np.linalg.norm(directions, axis=0)
    half = WINDOW * math.sqrt((2 - 2 * similarity) / width)
    counts = np.zeros((len(left), len(right)), np.uint8)
    for ours, theirs in zip((left @ directions).T, (right @ directions).T, strict=True):
        order = np.argsort(theirs)
        line = theirs[order]
        spans = zip(np.searchsorted(line, ours - half), np.searchsorted(line, ours + half, "right"), strict=True)
        for row, (begin, end) in zip(counts, spans, strict=True):
            row[order[begin:end]] += 1
    bar = least_collisions(recall) if width > 2 else 0
    a, b = np.nonzero(counts >= bar)
    keep = np.concatenate([np.einsum("ij,ij->i", left[a[i:i + 100_000]], right[b[i:i + 100_000]]) >= similarity
                           for i in range(0, len(a), 100_000)] or [np.empty(0, bool)])
    return a[keep], b[keep]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place each of n places can reach over the pairs."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _compare(similarity: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        one, two = key[1].as_py(), key[2].as_py()
        vectors = np.array(table.column("vector").combine_chunks().values.to_numpy(), np.float64)
        vectors = vectors.reshape(len(table), -1)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        block, ids = table.column("block").to_numpy(), table.column("id").to_numpy()
        copies = table.column("copies").to_numpy()
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        a, b = close_pairs(vectors[left], vectors[right], similarity)
        a, b = left[a], right[b]
        if one == two:
            a, b = a[a < b], b[a < b]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        rows = np.flatnonzero(links)
        return pa.table({"id": ids[rows], "links": links[rows].astype(np.int64), "root": ids[_roots(len(ids), a, b)[rows]]})
    return run


def vector_links(spark: SparkSession, vectors: DataFrame, similarity: float = 0.93, block: int = 2000,
                 id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """(``id``, ``n_links``, ``component_id``) for every row of ``vectors``.

    Only vectors of the same group and length are compared. Vectors that are null or zero or hold a null or
    non-finite value, and rows without a group, link with nothing. Other columns are not read.
    """
    folder = run_dir(spark, "vector-links")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("group"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x))
                       & F.exists("vector", lambda x: x != 0) & F.col("group").isNotNull(), F.lit(False))
    one, two = F.xxhash64("vector"), F.xxhash64("vector", F.lit("again"))
    rows = stored("rows", rows.withColumn("sound", sound).withColumn("one", one).withColumn("two", two))
    same = ["group", "one", "two"]
    classes = rows.filter("sound").groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    heads = rows.filter("sound").join(classes, same).filter("id = first").dropDuplicates(["id", *same])
    heads = heads.withColumn("size", F.size("vector"))

    # Blocks of about the wanted size: every group and length gets as many as it needs.
    sizes = heads.groupBy("group", "size").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    blocks = heads.join(sizes, ["group", "size"]).withColumn("block", F.pmod("one", F.col("blocks")).cast("int"))
    work = F.concat(F.transform(F.sequence(F.lit(0), F.col("block")), lambda k: F.struct(
        k.alias("a"), F.col("block").alias("b"))), F.transform(
        F.sequence(F.col("block"), F.col("blocks") - 1), lambda k: F.struct(F.col("block").alias("a"), k.alias("b"))))
    pieces = (blocks.withColumn("pair", F.explode(F.array_distinct(work)))
              .select(F.struct("group", "size").alias("set"), "pair.*", "id", "block", "copies", "vector"))
    found = stored("found", pieces.groupBy("set", "a", "b").applyInArrow(
        _compare(similarity), "id long, links long, root long"))

    groups = connected_components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")), folder)
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    result = classes.join(linked.withColumnRenamed("id", "first"), "first", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"), F.lit(True).alias("sound"))
    return rows.join(result, [*same, "sound"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
