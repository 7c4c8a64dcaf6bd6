"""Drop lines that many documents share, using sharded minimal perfect hash indexes.

Each distinct line longer than a minimum is known by a 128-bit hash. Lines
found in enough documents go into indexes: a minimal perfect hash turns a line
hash into a position in compact arrays, which hold a fingerprint, the document
count and the last document that holds the line. Documents probe those arrays:
hits are confirmed by the fingerprint, and lines that are not indexed stay.

The indexes are sharded by line hash, and probes travel to the shard of their
line. Lines so common that their probes would crowd one shard are at most
``_HEAD`` in number; their index is broadcast, and probed where the postings lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstation.io import new_run_dir, read_table, shuffle_partitions, write_parquet
from nearstation.llm.row_keys import has_unique_keys
from nearstation.llm.text_arrays import mix64

_HEAD = 10_000
_SHARD_LINES = 1 << 20
_BLANK = b" \t\n\x0b\x0c\r"


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys.

    Keys that meet no other key in a bit table of their number's size are
    placed there; the others go on to the next, smaller table. A key's
    position is the rank of its bit.
    """

    def __init__(self, keys: np.ndarray):
        self.tables: list[tuple[int, np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            size = (int(len(keys) * 1.5) + 64) // 64 * 64
            at = self._slots(keys, len(self.tables), size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            ranks = placed + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.tables.append((size, words, ranks))
            placed += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix64(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key; an unknown key gets any position, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (size, words, ranks) in enumerate(self.tables):
            at = self._slots(keys[left], level, size)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (ranks[at >> 6] + below)[found]
            left = left[~found]
        return out


class LineIndex:
    """Fingerprint, document count and last document of each indexed line."""

    def __init__(self, line: np.ndarray, fingerprint: np.ndarray, count: np.ndarray, last: np.ndarray):
        line, first = np.unique(line.view(np.uint64), return_index=True)
        self.hash = PerfectHash(line)
        at = self.hash.positions(line)
        self.fingerprints, self.counts, self.last = (np.empty(len(line), np.int64) for _ in range(3))
        self.fingerprints[at], self.counts[at], self.last[at] = fingerprint[first], count[first], last[first]

    def probe(self, line: np.ndarray, fingerprint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which lines are indexed, and the last document of each (any value where not)."""
        if not len(self.last):
            return np.zeros(len(line), bool), np.zeros(len(line), np.int64)
        at = self.hash.positions(line.view(np.uint64))
        return (at >= 0) & (self.fingerprints[at] == fingerprint), self.last[at]


def _line_keys(text: bytes, min_chars: int) -> Iterator[tuple[int, bytes | None]]:
    """Number and 128-bit hash of each line; None for lines too short to count."""
    for n, line in enumerate(text.lower().split(b"\n")):
        line = line.strip(_BLANK)
        long = len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars)
        yield n, xxhash.xxh3_128_digest(line) if long else None


def _postings(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """``key, line, fingerprint``: the distinct long lines of each document."""

    @F.arrow_udf("array<struct<line:long, fingerprint:long>>")
    def lines(texts: pa.Array) -> pa.Array:
        digests, offsets = [], [0]
        for value in texts.to_pylist():
            digests += {d for _, d in _line_keys((value or "").encode(), min_chars) if d}
            offsets.append(len(digests))
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        pairs = pa.StructArray.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1])], names=["line", "fingerprint"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)

    return docs.select(F.col(key).alias("key"), F.explode(lines(text)).alias("at")).select("key", "at.*")


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come shard by shard: first the lines to index, then the probes."""
    shard, entries, index = None, [], None
    for batch in batches:
        shards, counts, keys, lines, fingerprints = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "n_docs", "key", "line", "fingerprint"))
        probes = counts == 0
        cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(probes.astype(np.int8)) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(shards)], strict=True):
            if a == b:
                continue
            if shards[a] != shard:
                shard, entries, index = shards[a], [], None
            if not probes[a]:
                entries.append((lines[a:b], fingerprints[a:b], counts[a:b], keys[a:b]))
            elif entries:
                index = index or LineIndex(*(np.concatenate(x) for x in zip(*entries, strict=True)))
                known, last = index.probe(lines[a:b], fingerprints[a:b])
                drop = np.flatnonzero(known & (keys[a:b] != last)) + a
                yield pa.RecordBatch.from_arrays([pa.array(x[drop]) for x in (keys, lines, fingerprints)], names=["key", "line", "fingerprint"])


def repeated_lines(docs: DataFrame, key: str, text: str, min_chars: int, min_docs: int) -> DataFrame:
    """``key, line, fingerprint`` of each line that its document loses."""
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "lines")
    postings = _postings(docs, key, text, min_chars)
    if not has_unique_keys(docs, key):  # rows that share a key are one document
        postings = postings.distinct()
    postings = write_parquet(postings, f"{run_dir}/postings")
    shared = postings.groupBy("line", "fingerprint").agg(F.count("*").alias("n_docs"), F.max("key").alias("key"))
    shared = write_parquet(shared.where(F.col("n_docs") >= min_docs), f"{run_dir}/shared")
    # At most _HEAD lines can each hold a share of over 1 / _HEAD of all postings.
    crowded = F.col("n_docs") > postings.count() / _HEAD
    head = shared.where(crowded).select("line", "fingerprint", "n_docs", "key").toPandas()
    index = spark.sparkContext.broadcast(LineIndex(*(head[c].to_numpy(np.int64) for c in head.columns)))

    @F.arrow_udf("struct<known:boolean, last:long>")
    def probe_head(line: pa.Array, fingerprint: pa.Array) -> pa.Array:
        found = index.value.probe(line.to_numpy(zero_copy_only=False), fingerprint.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["known", "last"])

    probed = postings.withColumn("head", probe_head("line", "fingerprint"))
    from_head = probed.where(F.col("head.known") & (F.col("head.last") != F.col("key"))).select("key", "line", "fingerprint")
    parts = shuffle_partitions(spark)
    shards = max(16 * parts, shared.count() // _SHARD_LINES)
    probes = probed.where(~F.col("head.known")).select("line", "fingerprint", F.lit(0).cast("long").alias("n_docs"), "key")
    sharded = shared.where(~crowded).select("line", "fingerprint", "n_docs", "key").unionByName(probes)
    sharded = sharded.withColumn("shard", F.pmod("line", F.lit(shards))).repartition("shard")
    sharded = sharded.sortWithinPartitions("shard", F.col("n_docs") == 0)
    return from_head.unionByName(sharded.mapInArrow(_probe_shards, "key long, line long, fingerprint long"))


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", *, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """All documents without the lines that at least ``min_docs`` documents hold.

    A line is compared without surrounding ASCII white space and with A-Z in
    lower case; it counts from ``min_chars`` characters on. The document with
    the largest key keeps it. Adds ``n_lines`` (before) and ``n_dropped``,
    replacing columns of those names. A null or empty text is one empty line
    and stays as it is. Keys are whole numbers; rows whose key is null are
    returned unchanged. Rows that share a key count as one document and lose
    the same lines.
    """
    found = repeated_lines(docs.where(F.col(key).isNotNull()), key, text, min_chars, min_docs)
    drops = found.groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("line", "fingerprint")).alias("_drops"))

    @F.arrow_udf("struct<text:string, n_lines:long, n_dropped:long>")
    def keep(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, before, dropped = [], [], []
        for value, drop in zip(texts, drops, strict=True):
            value = value.as_py()
            n = (value or "").count("\n") + 1
            lost = 0
            if drop.is_valid:
                digests = np.stack([drop.values.field(0), drop.values.field(1)], 1).tobytes()
                gone = {digests[i : i + 16] for i in range(0, len(digests), 16)}
                lines = value.split("\n")
                stay = [k for k, digest in _line_keys(value.encode(), min_chars) if digest not in gone]
                lost = n - len(stay)
                value = "\n".join(lines[k] for k in stay)
            kept.append(value)
            before.append(n)
            dropped.append(lost)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(before), pa.array(dropped)], names=["text", "n_lines", "n_dropped"])

    joined = docs.drop("n_lines", "n_dropped").join(drops, F.col(key) == F.col("_key"), "left")
    out = joined.withColumn("_kept", keep(text, "_drops"))
    return out.withColumns({text: F.col("_kept.text"), "n_lines": F.col("_kept.n_lines"), "n_dropped": F.col("_kept.n_dropped")}).drop("_key", "_drops", "_kept")


def text_digest(text: str) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report for each document how many shared lines it loses, and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", text_digest("text").alias("kept_sha256"))
