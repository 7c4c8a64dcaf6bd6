"""The conversation trie against a plain dictionary of beginnings. The chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from nearstation.llm.conversation_trie import NODE_COLUMNS, prefix_trie

SCHEMA = "conv_id long, position int, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = own + sum(saved[b] for b in below[node])
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(node), parent, len(ids), len(below[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(8)
    made = {i: [(("user", "assistant")[k % 2], rng.choice(["hi", "h\u00e9", "", "why?", "a:b"])) for k in range(rng.randrange(7))] for i in range(300)}
    made |= {i: [("user", "the same"), ("assistant", "answer")] for i in range(1000, 1400)}  # a third are equal
    return made | {2000: [("user", str(k)) for k in range(3000)], 2001: [("user", str(k)) for k in range(2990)]}


@pytest.mark.parametrize("shard_turns", [200_000, 50, 1])
def test_nodes_equal_a_plain_computation(spark, conversations, shard_turns):
    if shard_turns == 1:  # every conversation a shard of its own
        conversations = {i: t for i, t in conversations.items() if i < 1050}
    rows = [(i, None, None, None, "x") for i in conversations]
    rows += [(i, k, role, text or None, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), shard_turns)
    assert nodes.columns == NODE_COLUMNS
    assert sorted(map(tuple, nodes.collect()), key=str) == expected(conversations)


def test_empty_tables_and_missing_ids(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    assert prefix_trie(spark.createDataFrame([(None, 0, "user", "hi", "x")], SCHEMA)).collect() == []
    (root,) = prefix_trie(spark.createDataFrame([(7, None, None, None, "x")], SCHEMA)).collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_leaves, root.saved_tokens) == (7, 0, None, 1, 1, 0)
