"""Group near-duplicate documents with MinHash signatures and an inverted index.

A document is the set of its shingles: runs of five words. Documents with equal
sets are one class and go on as one. Each class is posted under the values of
its first signature coordinates. Two signatures that agree in at least
``_MATCHES`` of ``_COORDINATES`` places must agree in one of the first
``_COORDINATES - _MATCHES + 1``, so that prefix finds every such pair. Classes
that meet in a posting list are compared over all places; of the pairs that
agree often enough, each list passes on its most similar ones that hold it
together, so a group of a million copies gives about a million pairs and not
their square. Every pair passed on is confirmed on the whole shingle sets.
Long lists are compared in blocks, dealt anew for each coordinate.

The pairs left out can matter only between classes that are still apart. A
second search finds all of those: the coordinates fall into so many groups that
one of them must agree as a whole, classes are posted under the values of each
group, and every list's members outside its main component are compared with
all of the list, by the smallest 256 hashes of their sets. Those are a small
set's whole content, so few pairs that are not links are passed on.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstation.io import new_run_dir, read_table, write_parquet
from nearstation.llm.components import connected_components
from nearstation.llm.row_keys import ROW, has_unique_keys, numbered_rows
from nearstation.llm.text_arrays import limit_batches, mix64, shingle_sets

_COORDINATES = 48
_BLOCK = 512
_LOWEST = 256
_CROWDED = 2000  # a list with more than this part of all postings is spread over several tasks
_FACTORS = np.random.default_rng(7).integers(1, 2**63, _COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _matches(similarity: float) -> int:
    """Agreeing coordinates asked of a pair: four standard deviations below what ``similarity`` gives."""
    return int(_COORDINATES * similarity - 4 * (_COORDINATES * similarity * (1 - similarity)) ** 0.5)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 32-bit minimum of each coordinate's permutation of the set."""
    lowest = np.full(_COORDINATES, np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[k : k + 4096, None] * _FACTORS).min(0))
    return (lowest >> np.uint64(32)).astype(np.uint32)


def _sketches(words: int, prefix: int):
    @F.arrow_udf("struct<n:long, set_a:long, set_b:long, prefix:array<int>, sketch:binary, joint:array<long>, lowest:binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        sets, prefixes, sketches, joint, smallest = [], [], [], [], []
        groups = np.arange(prefix) * _COORDINATES // prefix
        for shingles in shingle_sets(texts, words):
            lowest = signature(shingles)
            sets.append((len(shingles), int(shingles.sum(dtype=np.uint64).view(np.int64)), int((shingles * (shingles >> np.uint64(7))).sum(dtype=np.uint64).view(np.int64))))
            smallest.append((shingles[:_LOWEST] >> np.uint64(32)).astype(np.uint32).tobytes())
            prefixes.append(lowest[:prefix].view(np.int32))
            joint.append(mix64(np.add.reduceat(lowest * _FACTORS, groups)).view(np.int64))
            sketches.append((lowest * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes())
        sizes, a, b = zip(*sets, strict=True) if sets else ((), (), ())
        flat = pa.array(np.concatenate(prefixes) if prefixes else np.zeros(0, np.int32))
        lowest_hashes = pa.array(smallest, pa.binary())
        joined = pa.array(np.concatenate(joint) if joint else np.zeros(0, np.int64))
        offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * prefix)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.ListArray.from_arrays(offsets, flat), pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(offsets, joined), lowest_hashes],
            names=["n", "set_a", "set_b", "prefix", "sketch", "joint", "lowest"],
        )

    return sketch


def _strongest(pairs: np.ndarray, agree: np.ndarray) -> list[int]:
    """Of the pairs, the most similar ones that join what all of them join, and as many again of the rest.

    The second choice stands in where the whole sets do not confirm the first.
    """
    kept, left = [], np.argsort(-agree, kind="stable").tolist()
    for _ in range(2):
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        rest = []
        for k, (a, b) in zip(left, pairs[left].tolist(), strict=True):
            a, b = root(a), root(b)
            parent[a] = b
            (rest if a == b else kept).append(k)
        left = rest
    return kept


def _compare_lists(matches: int, similarity: float):
    """Compare the classes of each posting list; rows come sorted by list."""

    def compare(lists: np.ndarray, ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1]]))
        place = np.arange(len(lists)) - np.repeat(starts, np.diff(np.append(starts, len(lists))))
        block = np.cumsum(place % _BLOCK == 0)
        found, agree = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
        rows = np.arange(len(lists))
        for lag in range(1, _BLOCK):
            rows = rows[rows + lag < len(lists)]
            rows = rows[block[rows] == block[rows + lag]]
            if not len(rows):
                break
            near = rows[np.minimum(sizes[rows], sizes[rows + lag]) >= similarity * np.maximum(sizes[rows], sizes[rows + lag])]
            same = np.count_nonzero(sketches[near] == sketches[near + lag], axis=1)
            near, same = near[same >= matches], same[same >= matches]
            found.append(np.stack([near, near + lag], 1))
            agree.append(same)
        pairs = np.concatenate(found)
        pairs = ids[pairs[_strongest(pairs, np.concatenate(agree))]]
        return pa.RecordBatch.from_arrays([pa.array(pairs.min(1, initial=2**63 - 1)), pa.array(pairs.max(1, initial=-(2**63)))], names=["a", "b"])

    def in_pieces(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Compare some blocks at a time: in a group of copies, each gives a pair for any two of its rows."""
        lists = rows[0]
        if not len(lists):
            return
        starts = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1]]))
        place = np.arange(len(lists)) - np.repeat(starts, np.diff(np.append(starts, len(lists))))
        blocks = np.append(np.flatnonzero(place % _BLOCK == 0), len(lists))
        cuts = np.unique(blocks[np.searchsorted(blocks, np.append(np.arange(0, len(lists), 8 * _BLOCK), len(lists)))])
        for first, last in itertools.pairwise(cuts.tolist()):
            yield compare(*(x[first:last] for x in rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("list", "id", "n")]
            new.append(np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, _COORDINATES))
            held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
            # The last list may go on in the next batch; whole blocks of it need not wait.
            last = int(np.flatnonzero(np.append(True, held[0][1:] != held[0][:-1]))[-1]) if len(held[0]) else 0
            cut = last + (len(held[0]) - last) // _BLOCK * _BLOCK
            yield from in_pieces([x[:cut] for x in held])
            held = [x[cut:] for x in held]
        if held is not None:
            yield from in_pieces(held)

    return run


def may_be_similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether sets with these smallest hashes can reach ``similarity``; four standard deviations are allowed for the unseen rest."""
    whole = len(a) < _LOWEST and len(b) < _LOWEST
    if not whole:  # both are complete up to the smaller of their last values
        end = min(x[-1] for x in (a, b) if len(x) == _LOWEST)
        a, b = a[: np.searchsorted(a, end, "right")], b[: np.searchsorted(b, end, "right")]
    values = np.sort(np.concatenate([a, b]))
    both = np.count_nonzero(values[1:] == values[:-1])
    union = len(values) - both
    slack = 1 if whole else 1 + 4 * (similarity * (1 - similarity) * union) ** 0.5
    return both + slack >= similarity * union


def _compare_apart(matches: int, similarity: float):
    """Compare members of a list with a block of it, each pair only in the first list that both are in."""

    def arrays(side: pa.StructScalar) -> list[np.ndarray]:
        rows = side.values
        numbers = [rows.field(f).to_numpy() for f in ("id", "n", "component")]
        sketches = np.frombuffer(b"".join(rows.field("sketch").to_pylist()), np.uint8).reshape(len(rows), -1)
        return [*numbers, sketches, np.array(rows.field("joint").to_pylist(), np.int64), rows.field("lowest")]

    @F.arrow_udf("array<struct<a:long, b:long>>")
    def compare(places: pa.Array, outside: pa.Array, everyone: pa.Array) -> pa.Array:
        out = []
        for place, left, right in zip(places.to_pylist(), outside, everyone, strict=True):
            ids, n, component, sketch, joint, lowest = arrays(left)
            ids_b, n_b, component_b, sketch_b, joint_b, lowest_b = arrays(right)
            sets = [np.frombuffer(x, np.uint32) for x in lowest_b.to_pylist()]
            found = []
            for k, own in enumerate(lowest.to_pylist()):
                near = np.flatnonzero((component_b != component[k]) & (np.minimum(n_b, n[k]) >= similarity * np.maximum(n_b, n[k])))
                near = near[np.count_nonzero(sketch_b[near] == sketch[k], axis=1) >= matches]
                near = near[~(joint_b[near, :place] == joint[k, :place]).any(axis=1)]
                own = np.frombuffer(own, np.uint32)
                found += [{"a": min(ids[k], ids_b[m]), "b": max(ids[k], ids_b[m])} for m in near if may_be_similar(own, sets[m], similarity)]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return compare


def _pairs_apart(classes: DataFrame, sketches: DataFrame, groups: DataFrame, matches: int, similarity: float, run_dir: str) -> DataFrame:
    """``a, b``: every pair of classes in different components that may be similar enough."""
    labelled = classes.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    posted = labelled.select(F.posexplode("joint").alias("place", "value"), "component", "id")
    sizes = posted.groupBy("place", "value", "component").count().groupBy("place", "value")
    mixed = sizes.agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("size"), F.count("*").alias("components")).where("components > 1")
    members = posted.join(mixed.drop("components"), ["place", "value"])
    alike = ["id", "n", "set_a", "set_b"]
    needed = labelled.join(members.select("id").distinct(), "id", "left_semi").select(*alike, "component")
    needed = write_parquet(needed, f"{run_dir}/needed")
    needed = sketches.join(needed, alike).dropDuplicates(["id"]).select("id", F.struct("id", "n", "component", "sketch", "joint", "lowest").alias("member"))
    members = members.join(needed, "id")

    def blocks(rows: DataFrame, size: str, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.ceil(F.expr(size) / _BLOCK))
        return rows.groupBy("place", "value", part.alias(f"part_{name}")).agg(F.collect_list("member").alias(name))

    outside = blocks(members.where("component != main.component"), "size - main.count", "outside")
    both = outside.join(blocks(members, "size", "everyone"), ["place", "value"])
    return both.select(F.explode(_compare_apart(matches, similarity)("place", "outside", "everyone")).alias("p")).select("p.*").distinct()


def _confirm(words: int, percent: int):
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(shingle_sets(left, words), shingle_sets(right, words), strict=True):
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    return similar


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", *, words: int = 5, percent: int = 80) -> DataFrame:
    """``key, n_shingles, component_id`` for each document.

    Documents whose shingle sets share at least ``percent`` of their union are
    linked; a component is named by its smallest key. Texts without words have
    no shingles and are linked with nothing. Keys are whole numbers and not
    null; rows that repeat a key are one document each, in one component.
    """
    return _groups(docs, key, text, words, percent, has_unique_keys(docs, key))


def _groups(docs: DataFrame, key: str, text: str, words: int, percent: int, unique: bool) -> DataFrame:
    limit_batches(docs.sparkSession)
    run_dir = new_run_dir(docs.sparkSession, "near-duplicates")
    matches = _matches(percent / 100)
    sketch = _sketches(words, _COORDINATES - matches + 1)
    sketches = docs.select(F.col(key).alias("id"), sketch(text).alias("s")).select("id", "s.*")
    # The smallest hashes of a long text can take half its size, so they are worked out again where they are needed.
    sketched = write_parquet(sketches.drop("lowest"), f"{run_dir}/sketches")
    alike = ["n", "set_a", "set_b"]
    classes = sketched.where("n > 0").groupBy(*alike).agg(F.min_by(F.struct("id", "prefix", "sketch", "joint"), "id").alias("first"))
    classes = write_parquet(classes.select(*alike, "first.*"), f"{run_dir}/classes")

    posted = classes.select("id", "n", "sketch", F.posexplode("prefix").alias("place", "value"))
    posted = posted.withColumn("list", F.xxhash64("place", "value"))
    total = classes.count() * (_COORDINATES - matches + 1)
    # At most _CROWDED lists can each hold more than that part of all postings.
    crowded = posted.groupBy("list").count().where(F.col("count") > F.greatest(F.lit(8 * _BLOCK), F.lit(total / _CROWDED)))
    posted = posted.join(F.broadcast(crowded), "list", "left")
    dealt = F.xxhash64("id", "place")
    posted = posted.withColumn("part", F.coalesce(F.pmod(dealt, F.ceil(F.col("count") / (8 * _BLOCK))), F.lit(0)))
    posted = posted.select(F.xxhash64("list", "part").alias("list"), "id", "n", "sketch", dealt.alias("dealt"))
    sorted_lists = posted.repartition("list").sortWithinPartitions("list", "dealt").drop("dealt")
    pairs = sorted_lists.mapInArrow(_compare_lists(matches, percent / 100), "a long, b long").distinct()
    pairs = write_parquet(pairs, f"{run_dir}/pairs")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        named = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        # Once written, a short list has a known size, and Spark need not shuffle the texts to join it.
        named = write_parquet(named, f"{run_dir}/named-{name}")
        texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(named, "id", "left_semi")
        if not unique:
            texts = texts.dropDuplicates(["id"])
        texts = write_parquet(texts, f"{run_dir}/texts-{name}")
        left, right = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        links = pairs.join(left, "a").join(right, "b").where(_confirm(words, percent)("text_a", "text_b")).select("a", "b")
        return write_parquet(links, f"{run_dir}/links-{name}")

    links = confirmed(pairs, "strongest")
    groups = connected_components(links, f"{run_dir}/strongest")
    apart = _pairs_apart(classes, sketches, groups, matches, percent / 100, run_dir).join(pairs, ["a", "b"], "left_anti")
    more = confirmed(write_parquet(apart, f"{run_dir}/apart"), "apart")
    groups = connected_components(links.union(more), f"{run_dir}/all")

    members = classes.select(*alike, "id").join(groups, F.col("id") == F.col("node"), "left")
    members = members.select(*alike, F.coalesce("component", "id").alias("component_id"))
    return sketched.select("id", *alike).join(members, alike, "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", *, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest key, with its columns unchanged.

    Where keys repeat or are missing, rows are told apart by a number of their
    own, so a repeated key gives no second copy and a row without a key counts
    like any other. Texts without words are no copies of each other, but of
    rows that also share a key one stays.
    """
    if has_unique_keys(docs, key):
        groups = _groups(docs, key, text, words, percent, True)
        return docs.join(groups.where(F.col(key) == F.col("component_id")).select(key), key, "left_semi").select(*docs.columns)
    numbered = numbered_rows(docs)
    groups = _groups(numbered, ROW, text, words, percent, True)
    rows = groups.join(numbered.select(ROW, F.col(key).alias("_key")), ROW)
    worded = F.col("n_shingles") > 0
    group = [F.when(worded, F.col("component_id")), F.when(~worded, F.col("_key")), F.when(~worded & F.col("_key").isNull(), F.col(ROW))]
    first = F.min(F.struct(F.col("_key").isNull().alias("keyless"), "_key", ROW)).alias("first")
    kept = rows.groupBy(*(g.alias(f"group_{k}") for k, g in enumerate(group))).agg(first).select(f"first.{ROW}")
    return numbered.join(kept, ROW, "left_semi").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the near-duplicate group of each document, and keep one document of each."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
