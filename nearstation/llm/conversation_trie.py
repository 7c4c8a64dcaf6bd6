"""Share the prefixes of conversations: a trie of turns, and what each node saves.

Conversations that begin with the same turns need those turns only once, in a
prompt cache or in packed training rows. The trie's nodes are the distinct
beginnings; a node of depth ``d`` stands for the first ``d`` turns of all
conversations that start with them.

Texts never leave their rows: a turn becomes a 16-byte code, and a conversation
the string of its turns' codes. Those strings are sorted by range over the
cluster and cut into shards of bounded size, in which equal beginnings lie side
by side. Each shard codes its turns as small numbers in sorted order and inserts
its conversations into a ternary search tree, the median first, which keeps the
tree balanced. Only the beginnings of a shard's first and last conversation can
reach into other shards; these boundary nodes are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstation.io import new_run_dir, write_parquet

CODE_BYTES = 16
SHARD_TURNS = 200_000  # turns and conversations of one shard: tens of megabytes in a task

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
# Nodes as a shard gives them. Boundary nodes have a key, and their children, leaves and savings count only
# what lies below them in this shard outside the boundary.
_SHARD_SCHEMA = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, ends_sha256 string, key binary, parent_key binary, shard_order long, text_bytes long, ends string"""
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: the codes of its turns in order, joined, and their texts' lengths in bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.substring(F.sha2(F.concat_ws(":", F.char_length(role), role, text).cast("binary"), 256), 1, 2 * CODE_BYTES)
    turn = F.when(F.col("position").isNotNull(), F.struct("position", code.alias("code"), F.octet_length(text).alias("bytes")))
    coded = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    ordered = F.array_sort(F.collect_list("turn"))  # leaves nulls out
    return coded.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", lambda t: t["code"]), "")).alias("path"),
        F.transform("turns", lambda t: t["bytes"]).alias("sizes"),
    )


class _Tree:
    """A ternary search tree of turn numbers, in arrays; node 0 is the root of all conversations."""

    def __init__(self):
        self.turn, self.less, self.more, self.next = [-1], [-1], [-1], [-1]
        self.parent, self.depth, self.size = [-1], [0], [0]

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """Add a conversation and give the node of its last turn."""
        above = 0
        for turn, size in zip(turns, sizes):
            link, at, node = self.next, above, self.next[above]
            while node >= 0 and self.turn[node] != turn:
                link = self.less if turn < self.turn[node] else self.more
                at, node = node, link[node]
            if node < 0:
                node = link[at] = len(self.turn)
                for values, value in zip((self.turn, self.less, self.more, self.next, self.parent, self.depth, self.size),
                                         (turn, -1, -1, -1, above, self.depth[above] + 1, size)):
                    values.append(value)
            above = node
        return above


def _median_order(n: int) -> Iterator[int]:
    """0 to n-1, the middle first, then the middles of both halves, and so on."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _shard_nodes(rows: list[tuple[int, bytes, list[int]]], order: int) -> pa.RecordBatch:
    """The nodes of one shard: conversations ``(id, path, sizes)`` sorted by path, then id."""
    paths, sizes, members = [], [], []
    for conv_id, path, lengths in rows:
        if not paths or paths[-1] != path:
            paths.append(path)
            sizes.append(lengths)
            members.append([])
        members[-1].append(conv_id)
    codes = np.frombuffer(b"".join(paths), dtype=f"S{CODE_BYTES}")
    numbers = np.unique(codes, return_inverse=True)[1].tolist()
    starts = np.cumsum([0] + [len(p) // CODE_BYTES for p in paths]).tolist()

    tree, last_nodes = _Tree(), [0] * len(paths)
    for i in _median_order(len(paths)):
        last_nodes[i] = tree.insert(numbers[starts[i]:starts[i + 1]], sizes[i])

    n = len(tree.turn)
    convs, least, ends = [0] * n, [None] * n, [None] * n
    for node, ids in zip(last_nodes, members):
        convs[node], least[node], ends[node] = len(ids), ids[0], ",".join(map(str, ids))

    keys: list[bytes | None] = [None] * n
    place = [None] * n
    for side, i in enumerate((0, len(paths) - 1)):
        node, above = last_nodes[i], []
        while node >= 0:
            above.append(node)
            node = tree.parent[node]
        digest = hashlib.sha256()
        for depth, node in enumerate(reversed(above)):
            if depth:
                digest.update(paths[i][(depth - 1) * CODE_BYTES:depth * CODE_BYTES])
            if keys[node] is None:
                keys[node], place[node] = digest.copy().digest(), 2 * order + side

    # Nodes are made after the node above them, so going backwards meets every node below first.
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, 0, -1):
        above = tree.parent[node]
        convs[above] += convs[node]
        if least[above] is None or least[node] < least[above]:
            least[above] = least[node]
        if keys[node] is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (convs[node] - 1) * tree.size[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]

    above = [keys[p] if p >= 0 and k is None else None for p, k in zip(tree.parent, keys)]
    columns = {
        "conv_id": pa.array(least, pa.int64()),
        "depth": pa.array(tree.depth, pa.int64()),
        "parent_conv_id": pa.array([least[p] if k is None and a is None else None for p, k, a in zip(tree.parent, keys, above)], pa.int64()),
        "n_convs": pa.array(convs, pa.int64()),
        "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()),
        "saved_tokens": pa.array(saved, pa.int64()),
        "ends_sha256": pa.array([None if k else hashlib.sha256(e.encode()).hexdigest() if e else _NO_ENDS for k, e in zip(keys, ends)], pa.string()),
        "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array(above, pa.binary()),
        "shard_order": pa.array(place, pa.int64()),
        "text_bytes": pa.array(tree.size, pa.int64()),
        "ends": pa.array([e if k else None for k, e in zip(keys, ends)], pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _build_shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into shards of bounded size and give the nodes of each."""
    order = TaskContext.get().partitionId() << 32
    rows, held = [], 0
    for batch in batches:
        for row in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist(), batch.column("sizes").to_pylist()):
            rows.append(row)
            held += 1 + len(row[2])
            if held >= shard_turns:
                yield _shard_nodes(rows, order)
                order, rows, held = order + 1, [], 0
    if rows:
        yield _shard_nodes(rows, order)


def _roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete merged boundary nodes, which come in the trie's own order: each node before those below it.

    Holds only the nodes between the root and the current one.
    """
    open_nodes: list[dict] = []
    done: list[dict] = []

    def close() -> None:
        node = open_nodes.pop()
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("text_bytes")
        if open_nodes:
            above = open_nodes[-1]
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
        done.append(node)

    schema = pa.schema([(c, pa.int64()) for c in NODE_COLUMNS[:-1]] + [("key", pa.binary())])
    for batch in batches:
        for node in batch.to_pylist():
            while open_nodes and open_nodes[-1]["depth"] >= node["depth"]:
                close()
            open_nodes.append(node | {"parent_conv_id": None})
        yield pa.RecordBatch.from_pylist(done, schema)
        done.clear()
    while open_nodes:
        close()
    yield pa.RecordBatch.from_pylist(done, schema)


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each boundary node's member ids, whose pieces come side by side and in order."""
    key, digest, done = None, None, []
    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    for batch in batches:
        for next_key, piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if next_key == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append({"key": key, "ends_sha256": digest.hexdigest()})
                key, digest = next_key, hashlib.sha256()
            digest.update(piece.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
        done.clear()
    if key is not None:
        yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": digest.hexdigest()}], schema)


def prefix_trie(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The trie of conversations, one row per node.

    ``turns`` has ``conv_id`` (a whole number), ``position``, ``role`` and
    ``text``; other columns are ignored. A row with a null position says only
    that its conversation exists, so that one without turns can be a member.
    Null roles and texts count as empty. Turns that share a position are
    all kept, in the order of their codes. Rows without an id are left out. An
    empty table has no nodes, not even the root.

    A node is the first ``depth`` turns of conversation ``conv_id``, its
    smallest member; ``parent_conv_id`` is the parent's. ``n_convs`` counts
    members, ``n_children`` the nodes right below, ``n_leaves`` the childless
    nodes in its subtree (itself included). ``saved_tokens`` sums, over the
    subtree, the bytes of each node's last text for every member but one.
    ``ends_sha256`` digests the ids of the members that end at the node.

    A conversation must fit in a row at some 20 bytes a turn. Any number of
    conversations may be equal. The boundary nodes, two paths for each shard,
    pass through one task as a stream. ``shard_turns`` bounds a shard and
    changes nothing in the result.
    """
    spark = turns.sparkSession
    run_dir = new_run_dir(spark, "conversation_trie")
    paths = write_parquet(_paths(turns), f"{run_dir}/paths")
    ranges = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = write_parquet(ranges.mapInArrow(partial(_build_shards, shard_turns=shard_turns), _SHARD_SCHEMA), f"{run_dir}/nodes")

    boundary, inner = nodes.where(F.col("key").isNotNull()), nodes.where(F.col("key").isNull())
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = boundary.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in sums],
        F.first("text_bytes").alias("text_bytes"), F.min("shard_order").alias("shard_order"),
    )
    in_order = merged.coalesce(1).sortWithinPartitions("shard_order", "depth").drop("shard_order")
    rolled_up = in_order.mapInArrow(_roll_up, ", ".join(f"{c} long" for c in NODE_COLUMNS[:-1]) + ", key binary")
    pieces = boundary.where(F.col("ends").isNotNull()).select("key", "shard_order", "ends")
    ends = pieces.repartition("key").sortWithinPartitions("key", "shard_order").drop("shard_order").mapInArrow(
        _join_ends, "key binary, ends_sha256 string")
    complete = write_parquet(rolled_up.join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))), f"{run_dir}/boundary")

    parents = complete.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below = inner.where(F.col("parent_key").isNotNull()).join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent"))
    within = inner.where(F.col("parent_key").isNull())
    return complete.select(*NODE_COLUMNS).unionByName(below.select(*NODE_COLUMNS)).unionByName(within.select(*NODE_COLUMNS))
