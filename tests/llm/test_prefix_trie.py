"""The prefix trie against a plain one built in memory. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ledgerfold.llm import prefix_trie
from ledgerfold.llm.prefix_trie import Skeleton

SCHEMA = "conv_id long, turn long, role string, text string, path string, words string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, out = defaultdict(list), {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        out[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def rows_of(conversations):
    return [(c, t, role, text, "x", "y") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("per_shard", [7, 200_000])
def test_equals_the_plain_trie(spark, per_shard, monkeypatch):
    rng = random.Random(3)
    said = [("user", "pay my loan"), ("assistant", "which one?"), ("user", ""), ("", "a \t b\x0bc d"), ("us", "erpay my loan")]
    made = {i: [rng.choice(said) for _ in range(rng.randrange(6))] for i in range(0, 300, 3)}
    made |= {1000 + i: said[:3] for i in range(60)}  # one conversation copied often enough to fill many partitions
    made[5000] = [said[i % 5] for i in range(400)]
    table = spark.createDataFrame(rows_of(made), SCHEMA)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(spark, table, ids, turns_per_shard=per_shard)
    got = nodes.join(prefix_trie.id_list_digests(ends), ["conv_id", "depth"], "full").collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == plain(made) and len(got) == len(plain(made))


def test_odd_rows(spark):
    rows = [(1, None, "user", None), (1, 0, None, "hi"), (2, 0, "", "hi"), (2, None, "user", ""), (None, 0, "user", "lost"),
            (3, 1, "b", "y"), (3, 1, "a", "x"), (4, 1, "a", "x"), (4, 1, "b", "y")]
    report = prefix_trie.node_report(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r.conv_id, r.depth): r.n_convs for r in report.collect()}
    assert found == {(1, 0): 4, (1, 1): 2, (1, 2): 2, (3, 1): 2, (3, 2): 2}
    assert prefix_trie.node_report(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_skeleton_names_each_shared_prefix_once():
    a, b, c = (bytes([k]) * 16 for k in b"abc")
    skeleton = Skeleton([a + b, a + b + c, a + c, b""][:3])
    assert skeleton.parents == [-1, 0, 1, 2, 1]
    assert [p.tolist() for p in skeleton.paths] == [[0, 1, 2], [0, 1, 2, 3], [0, 1, 4]]
    assert skeleton.on_path(1, a + b + b).tolist() == [0, 1, 2]
