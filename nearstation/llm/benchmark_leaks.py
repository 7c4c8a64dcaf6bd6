"""Find and remove benchmark passages in training documents.

The benchmark's windows of ten normalised words are broadcast as a set of
hashes, and documents are scanned for them; each hash hit is confirmed word by
word. A benchmark beyond the size of a block is held one block at a time: the
documents are scanned for it, the hits stored, and the block released before
the next. No document is shuffled for a benchmark of one block.

Words are runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased. A benchmark item of fewer than ten words, but not none, is one
window. Null or empty texts have no words and no hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearstation.io import new_run_dir, read_table, write_parquet
from nearstation.llm.row_keys import ROW, numbered_rows
from nearstation.llm.text_arrays import ALPHANUMERIC_WORDS, split_words, text_chunks, windows

HITS = "struct<n_words:long, spans:array<struct<start:long, stop:long>>, items:array<string>>"
_HITS = "_hits"
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))


def _window_text(words, first: int, size: int) -> bytes:
    return b" ".join(words.data[words.starts[k] : words.ends[k]].tobytes() for k in range(first, first + size))


class WindowSet:
    """The distinct word windows of some benchmark items, found by hash and confirmed by text."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.items: dict[bytes, list[str]] = {}
        self.lengths: set[int] = set()
        hashes: list[np.ndarray] = []
        for item, text in items:
            for data, offsets in text_chunks(pa.array([text], pa.string())):
                words = split_words(data, offsets, ALPHANUMERIC_WORDS)
                found, first = windows(words.hashes(), words.offsets, size, short=True)
                length = min(size, len(words.starts))
                hashes.append(found)
                for k in first:
                    self.lengths.add(length)
                    owners = self.items.setdefault(_window_text(words, k, length), [])
                    if item is not None and item not in owners:
                        owners.append(item)
        self.hashes = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]))
        bits = max(16, int(len(self.hashes)).bit_length() + 5)
        self.shift = np.uint64(64 - bits)
        self.filter = np.zeros(1 << bits, bool)
        self.filter[(self.hashes >> self.shift).astype(np.int64)] = True

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        likely = np.flatnonzero(self.filter[(hashes >> self.shift).astype(np.int64)])
        return likely[np.isin(hashes[likely], self.hashes)]


def scan(texts: pa.Array, known: WindowSet) -> pa.Array:
    """Per text: its word count, the word spans that windows cover, and the items they come from."""
    counts, spans, items = [], [], []
    for data, offsets in text_chunks(texts):
        words = split_words(data, offsets, ALPHANUMERIC_WORDS)
        hashes = words.hashes()
        chunk = len(counts)
        counts += np.diff(words.offsets).tolist()
        spans += [[] for _ in range(len(offsets) - 1)]
        items += [set() for _ in range(len(offsets) - 1)]
        for length in sorted(known.lengths):
            found, first = windows(hashes, words.offsets, length)
            for k in first[known.candidates(found)].tolist():
                owners = known.items.get(_window_text(words, k, length))
                if owners is not None:
                    text = int(np.searchsorted(words.offsets, k, "right")) - 1
                    start = k - int(words.offsets[text])
                    spans[chunk + text].append((start, start + length))
                    items[chunk + text].update(owners)
    merged = [[{"start": a, "stop": b} for a, b in union(x)] for x in spans]
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(merged, span), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
        names=["n_words", "spans", "items"],
    )


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching half-open spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The benchmark's items in lists of at most ``block_bytes`` of text (or one longer item)."""
    block, held = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        size = len((row[1] or "").encode())
        if block and held + size > block_bytes:
            yield block
            block, held = [], 0
        block.append(tuple(row))
        held += size
    yield block


@F.arrow_udf(_SPANS)
def _joined(spans: pa.Array) -> pa.Array:
    merged = [union([(x["start"], x["stop"]) for x in row]) for row in spans.to_pylist()]
    return pa.array([[{"start": a, "stop": b} for a, b in row] for row in merged], spans.type)


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", *, item_id: str = "item_id", item_text: str = "text",
    window: int = 10, block_bytes: int = 8 << 20, into: str = "hits",
) -> DataFrame:
    """``docs`` with the benchmark windows found in each text, as ``n_words``, word ``spans`` and ``items``.

    They are one column, named by ``into``. ``block_bytes`` bounds the part of
    the benchmark that is held in memory; for a larger one the texts are
    scanned once for each part.
    """
    context = docs.sparkSession.sparkContext
    blocks = _blocks(benchmark, item_id, item_text, block_bytes)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return docs.withColumn(into, _scanner(context.broadcast(WindowSet(first, window)))(F.col(text)))

    numbered, run_dir = numbered_rows(docs), new_run_dir(docs.sparkSession, "benchmark-hits")
    for number, block in enumerate(chain([first, second], blocks)):
        known = context.broadcast(WindowSet(block, window))
        found = write_parquet(numbered.select(ROW, _scanner(known)(F.col(text)).alias(into)), f"{run_dir}/block={number}")
        known.destroy()
    found = docs.sparkSession.read.schema(found.schema).parquet(f"{run_dir}/block=*")
    hits = found.groupBy(ROW).agg(
        F.max(f"{into}.n_words").alias("n_words"),
        F.flatten(F.collect_list(f"{into}.spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"{into}.items")))).alias("items"),
    )
    hits = hits.select(ROW, F.struct("n_words", _joined("spans").alias("spans"), "items").alias(into))
    return numbered.drop(into).join(hits, ROW).drop(ROW)


def _scanner(known: Broadcast):
    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        return scan(texts, known.value)

    return hits


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    return benchmark_hits(docs, benchmark, text, into=_HITS, **options).where(F.size(f"{_HITS}.spans") == 0).drop(_HITS)


def cut_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents, with the words of benchmark windows cut out of the text.

    A cut reaches from the first to the last hit word of a span; what lies
    around it stays as it is.
    """

    @F.arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for value, cuts in zip(texts, spans.to_pylist()):
            raw = value.as_py()
            if cuts:
                raw = raw.encode()
                words = split_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), ALPHANUMERIC_WORDS)
                for cut in reversed(cuts):
                    raw = raw[: words.starts[cut["start"]]] + raw[words.ends[cut["stop"] - 1] :]
                raw = raw.decode()
            kept.append(raw)
        return pa.array(kept, pa.string())

    found = benchmark_hits(docs, benchmark, text, into=_HITS, **options)
    return found.withColumn(text, without(F.col(text), F.col(f"{_HITS}.spans"))).drop(_HITS)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report for each document how many words lie in benchmark passages, and whose."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    hits = benchmark_hits(docs.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return hits.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
