"""The trie of conversation prefixes: which conversations start alike, for how long, and what sharing that saves.

A conversation is a path of turn digests. Paths are range-partitioned in sorted order, so the conversations below a
node lie next to each other. Only nodes on the path of a splitter, the first path of a partition, can reach into a
second partition; the trie of these paths is the skeleton. It is small (partitions times path length) and known to
every task. Each task finishes all other nodes of its partition by itself. What the partitions found for skeleton
nodes is added up, and the skeleton alone is rolled up from its leaves to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.session import run_dir

_DIGEST = 16
_NODES = ("skeleton long, skeleton_parent long, shard int, conv_id long, depth long, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends array<long>")


def _turns_shared(a: bytes, b: bytes) -> int:
    most = min(len(a), len(b)) // _DIGEST
    if a[:most * _DIGEST] == b[:most * _DIGEST]:
        return most
    low, high = 0, most - 1  # the first `low` turns agree, the first `high + 1` do not
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * _DIGEST] == b[:middle * _DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass
class Skeleton:
    """The trie of all splitter paths. Node 0 is the root, and every node comes after its parent."""

    splitters: list[bytes]
    parents: list[int] = field(default_factory=lambda: [-1])
    paths: list[np.ndarray] = field(default_factory=list)  # the nodes on each splitter's path, root first

    def __post_init__(self):
        before, above = b"", np.zeros(1, np.int64)
        for path in self.splitters:
            shared, turns = _turns_shared(before, path), len(path) // _DIGEST
            new = np.arange(len(self.parents), len(self.parents) + turns - shared)
            above = np.concatenate([above[:shared + 1], new])
            self.parents += above[shared:-1].tolist()
            self.paths.append(above)
            before = path

    def on_path(self, shard: int, path: bytes) -> np.ndarray:
        """The skeleton nodes that a path of this partition runs through: those it shares with a splitter beside it."""
        found = np.zeros(1, np.int64)
        for k in (shard - 1, shard):
            if 0 <= k < len(self.splitters):
                shared = self.paths[k][:_turns_shared(self.splitters[k], path) + 1]
                found = shared if len(shared) > len(found) else found
        return found


def _shard_nodes(shard: int, rows: pa.Table, skeleton: Skeleton) -> pa.Table:
    """All nodes of one partition, parents first; of skeleton nodes, only what their other descendants add up to."""
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    known, depth, parent, words, ends = [], [], [], [], []
    stack, before = [], b""

    def opened(skeleton_node: int, turn_words: int) -> None:
        known.append(skeleton_node)
        depth.append(len(stack))
        parent.append(stack[-1] if stack else -1)
        words.append(turn_words)
        ends.append([])
        stack.append(len(known) - 1)

    opened(0, 0)
    for conv_id, path, counts in zip(*(rows.column(c) for c in ("conv_id", "path", "words")), strict=True):
        path = path.as_py()
        shared = _turns_shared(before, path)
        if len(path) > shared * _DIGEST:
            del stack[shared + 1:]
            on_skeleton, counts = skeleton.on_path(shard, path), counts.as_py()
            for d in range(shared + 1, len(path) // _DIGEST + 1):
                opened(int(on_skeleton[d]) if d < len(on_skeleton) else -1, counts[d - 1])
        ends[stack[len(path) // _DIGEST]].append(conv_id.as_py())
        before = path
    n = len(known)
    convs, least = [len(e) for e in ends], [e[0] if e else None for e in ends]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for k in range(n - 1, 0, -1):
        if known[k] < 0:  # every child of this node has been added to it by now
            up = parent[k]
            leaves[k] = leaves[k] or 1
            saved[k] += (convs[k] - 1) * words[k]
            convs[up] += convs[k]
            least[up] = least[k] if least[up] is None else min(least[up], least[k])
            children[up] += 1
            leaves[up] += leaves[k]
            saved[up] += saved[k]
    above = [-1 if p < 0 else known[p] for p in parent]
    by_parent = [None if p < 0 or up >= 0 else least[p] for p, up in zip(parent, above, strict=True)]

    def or_null(values: list[int]) -> pa.Array:
        return pa.array([v if v >= 0 else None for v in values], pa.int64())

    columns = [or_null(known), or_null(above), pa.array([shard] * n, pa.int32()), pa.array(least, pa.int64()),
               pa.array(depth, pa.int64()), pa.array(by_parent, pa.int64()),
               *(pa.array(c, pa.int64()) for c in (convs, children, leaves, saved, words)),
               pa.array(ends, pa.list_(pa.int64()))]
    return pa.Table.from_arrays(columns, [c.split()[0] for c in _NODES.split(", ")])


def _rolled_up(skeleton: Skeleton, sums: list) -> list[tuple]:
    """Whole skeleton nodes from the sums of what the partitions found: (node, conv_id, depth, ..., saved_tokens)."""
    found = {r["skeleton"]: list(r)[1:] for r in sums}  # least id, depth, convs, children, leaves, saved, words
    for k in range(len(skeleton.parents) - 1, -1, -1):
        node = found[k]
        node[4] = node[4] or 1
        node[5] += (node[2] - 1) * node[6]
        if k:
            up = found[skeleton.parents[k]]
            up[0] = node[0] if up[0] is None else min(up[0], node[0])
            up[2] += node[2]
            up[3] += 1
            up[4] += node[4]
            up[5] += node[5]
    return [(k, n[0], n[1], found[skeleton.parents[k]][0] if k else None, *n[2:6]) for k, n in sorted(found.items())]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(``conv_id``, ``path``, ``words``): per conversation, its turns' digests in order and their word counts.

    Turns are taken by ``turn``, null first, and turns with the same number in the order of their digests. A null
    role or text counts as empty. ``conversations`` adds the ids of conversations that may have no turn at all.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))
    one = F.struct(F.col("turn").cast("long").alias("turn"), digest.alias("digest"),
                   F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), one.alias("one"))
    if conversations is not None:
        ids = conversations.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return grouped.select("conv_id", F.unhex(F.array_join("all.digest", "")).alias("path"), F.col("all.words").alias("words"))


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None,
                turns_per_shard: int = 200_000) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and for each node the conversations that end there.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored, and so are rows
    without a ``conv_id``. See ``conversation_paths`` for the order of turns. A node is a distinct sequence of first
    turns and its members are the conversations that start with it. A node's smallest member and its depth name it.

    Nodes: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree) and ``saved_tokens`` (summed over its subtree, the words of each
    node's last turn for every member but one). The root has depth 0; a table without conversations has no nodes.
    Ends: ``conv_id``, ``depth``, ``part`` and ``ends``, at least one row per node. A node's lists in the order of
    ``part`` give all ids in ascending order; a list never holds more than one partition's conversations.

    A conversation's path must fit into memory (16 bytes a turn); texts are never gathered.
    """
    out = run_dir(spark, "prefix-trie")
    conversation_paths(turns, conversations).write.parquet(f"{out}/paths")
    paths = spark.read.parquet(f"{out}/paths")
    size = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    placed = paths.repartitionByRange(1 + size // turns_per_shard, "path", "conv_id")
    placed.withColumn("part", F.spark_partition_id()).write.parquet(f"{out}/placed")
    placed = spark.read.parquet(f"{out}/placed")
    firsts = sorted((r["part"], r["path"]) for r in placed.groupBy("part").agg(F.min("path").alias("path")).collect())
    skeleton = Skeleton([bytes(path) for _, path in firsts[1:]])
    shared = spark.sparkContext.broadcast((skeleton, {part: k for k, (part, _) in enumerate(firsts)}))

    def nodes_of(key: tuple, rows: pa.Table) -> pa.Table:
        trie, shards = shared.value
        return _shard_nodes(shards[key[0].as_py()], rows, trie)

    placed.groupBy("part").applyInArrow(nodes_of, _NODES).write.parquet(f"{out}/found")
    found = spark.read.parquet(f"{out}/found")
    sums = found.filter("skeleton is not null").groupBy("skeleton").agg(
        F.min("conv_id"), F.max("depth"), *(F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("words")).collect()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    top = spark.createDataFrame(_rolled_up(skeleton, sums) if sums else [],
                                "skeleton long, " + ", ".join(f"{c} long" for c in columns))
    names = F.broadcast(top.select("skeleton", F.col("conv_id").alias("_id"), F.col("depth").alias("_depth")))
    inner = found.filter("skeleton is null").join(
        names.select(F.col("skeleton").alias("skeleton_parent"), "_id"), "skeleton_parent", "left").withColumn(
        "parent_conv_id", F.coalesce("_id", "parent_conv_id"))
    ends = found.join(names, "skeleton", "left").select(
        F.coalesce("_id", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("part"), "ends")
    return inner.select(columns).union(top.select(columns)), ends


def id_list_digests(ends: DataFrame) -> DataFrame:
    """(``conv_id``, ``depth``, ``ends_sha256``): the digest of each node's ids as decimals joined by commas.

    A node's lists are read one after the other and only the digest's state is kept, however many there are.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, empty = None, None, True

        def closed(done: list[tuple]) -> pa.RecordBatch:
            ids, depths, digests = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(depths, pa.int64()), pa.array(digests)],
                                              ["conv_id", "depth", "ends_sha256"])

        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ends")), strict=True):
                if (conv_id, depth) != node:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state, empty = (conv_id, depth), hashlib.sha256(), True
                if ids:
                    state.update(("" if empty else ",").encode() + ",".join(map(str, ids)).encode())
                    empty = False
            if done:
                yield closed(done)
        if node:
            yield closed([(*node, state.hexdigest())])

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return ordered.select("conv_id", "depth", "ends").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def node_report(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with ``ends_sha256``, a digest of the conversations that end at each."""
    nodes, ends = prefix_trie(spark, turns, conversations)
    return nodes.join(id_list_digests(ends), ["conv_id", "depth"]).select(*nodes.columns, "ends_sha256")
