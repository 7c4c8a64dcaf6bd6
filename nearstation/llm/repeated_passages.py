"""Remove every passage of a minimum length that also stands elsewhere in the corpus.

Each window of 200 bytes is filed under its smallest 32-byte hash, its anchor.
Equal windows have equal anchors, so a window can only repeat where its anchor
does. Neighbouring windows with the same anchor form a run. A run that occurs
twice as a whole repeats entirely; inside long copies this settles everything.

Where the runs of an anchor differ, as at the edges of copies, the suffixes
that start at the anchor are sorted deep-shallow: multikey quicksort orders
them by their first 32 bytes, and a blind trie orders each group that shares
those. Suffixes below one trie node agree up to its depth; comparing what
stands before their anchors tells which windows repeat. Only an anchor with
thousands of different runs, too many for one task, has its windows dealt out
and counted by hash. Hashes have 64 bits; equal hashes are taken as equal bytes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstation.io import new_run_dir, read_table, write_parquet
from nearstation.llm.row_keys import ROW, has_unique_keys, numbered_rows
from nearstation.llm.text_arrays import limit_batches, mix64, text_chunks

_GRAM = 32
_SLICE = 1 << 19
_CROWDED = 4096  # different runs of one anchor that a single task sorts
_SPANS = 1024
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def span_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, the hash of the bytes that start at each position and have that length."""
    out = [np.zeros(max(0, len(data) - size + 1), np.uint64) for size in sizes]
    done = [0] * len(sizes)
    power, width = _VALUES[data], 1
    while width <= max(sizes):
        # ``power`` holds the hashes of ``width`` bytes; sizes are put together from powers of two.
        for k, size in enumerate(sizes):
            if size & width and len(out[k]):
                out[k] = out[k] * np.uint64(pow(_BASE, width, 2**64)) + power[done[k] : done[k] + len(out[k])]
                done[k] += width
        power = power[:-width] * np.uint64(pow(_BASE, width, 2**64)) + power[width:]
        width *= 2
    return [mix64(x) for x in out]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs of windows as ``text, anchor, run hash, first, last``; positions count from the text's start."""
    found = []
    for at in range(0, len(data), _SLICE):
        grams, windows = span_hashes(data[at : at + _SLICE + length - 1], (_GRAM, length))
        if not len(windows):
            continue
        anchors = _smallest(grams, length - _GRAM + 1)
        starts = np.arange(at, at + len(windows))
        text = np.searchsorted(offsets, starts, "right") - 1
        whole = np.flatnonzero(starts + length <= offsets[text + 1])
        if not len(whole):
            continue
        anchors, text, starts, windows = anchors[whole], text[whole], starts[whole], windows[whole]
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))
        first = np.flatnonzero(new)
        # Two windows cover a run of up to ``length`` windows; a longer one is cut.
        place = np.arange(len(new)) - np.repeat(first, np.diff(np.append(first, len(new))))
        first = np.flatnonzero(place % length == 0)
        last = np.append(first[1:], len(new)) - 1
        run = mix64(windows[first] * np.uint64(3) + windows[last] * np.uint64(5) + (last - first).astype(np.uint64))
        begin = offsets[text[first]]
        found.append(np.stack([text[first], anchors[first].view(np.int64), run.view(np.int64), starts[first] - begin, starts[last] - begin]))
        # Windows that repeat within their own run are runs of their own as well.
        tagged = windows + mix64(np.cumsum(new).astype(np.uint64))
        ordered = np.sort(tagged)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at_own = np.flatnonzero(np.isin(tagged, twice))
            own = starts[at_own] - offsets[text[at_own]]
            found.append(np.stack([text[at_own], anchors[at_own].view(np.int64), windows[at_own].view(np.int64), own, own]))
    if not found:
        return [np.zeros(0, np.int64)] * 5
    columns = np.concatenate(found, 1)
    return list(columns[:, np.argsort(columns[0], kind="stable")])


def _lists(rows: np.ndarray, count: int, columns: dict[str, np.ndarray]) -> pa.Array:
    offsets = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns)))


def repeated_ranges(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """``key, first, last``: ranges of window starts whose windows stand elsewhere too."""
    run_dir = new_run_dir(docs.sparkSession, "passages")

    @F.arrow_udf("array<struct<anchor:long, run:long, first:long, more:int>>")
    def runs(texts: pa.Array) -> pa.Array:
        parts = [(len(offsets) - 1, window_runs(data, offsets, length)) for data, offsets in text_chunks(texts)]
        before = np.cumsum([0, *(n for n, _ in parts)])
        parts = [[rows + base, *rest] for base, (_, (rows, *rest)) in zip(before, parts, strict=False)]
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 5
        anchor, run, first, last = columns[1:]
        # A run's length is a small number, which takes less room than its end.
        return _lists(columns[0], len(texts), {"anchor": anchor, "run": run, "first": first, "more": (last - first).astype(np.int32)})

    posts = docs.select(F.col(key).alias("key"), F.explode(runs(text)).alias("r")).select("key", "r.*")
    posts = write_parquet(posts, f"{run_dir}/runs")
    kinds = posts.groupBy("anchor", "run").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "more")).alias("one"))
    kinds = write_parquet(kinds, f"{run_dir}/kinds")
    whole = posts.join(kinds.where("n > 1").select("anchor", "run"), ["anchor", "run"])
    whole = whole.select("key", "first", (F.col("first") + F.col("more")).alias("last"))

    # Where runs of one anchor differ, parts of them may be equal still.
    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > _CROWDED).alias("crowded"))
    asked = kinds.join(mixed, "anchor").groupBy("one.key").agg(F.collect_list(F.struct("anchor", "crowded", "one.first", (F.col("one.first") + F.col("one.more")).alias("last"))).alias("ranges"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    pieces = texts.join(asked, "key").select("key", F.explode(_anchored_pieces(length)("text", "ranges")).alias("p")).select("key", "p.*")
    pieces = write_parquet(pieces, f"{run_dir}/pieces")
    grouped = pieces.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    sorted_parts = grouped.mapInArrow(_sort_pieces(length), "key long, first long, last long")

    @F.arrow_udf("array<long>")
    def windows(column: pa.Array) -> pa.Array:
        hashes = [span_hashes(np.frombuffer(piece.as_py(), np.uint8), (length,))[0].view(np.int64) for piece in column]
        return pa.array(hashes, pa.list_(pa.int64()))

    single = pieces.where("crowded").select("key", "first", F.posexplode(windows("piece")).alias("place", "window"))
    twice = single.groupBy("window").count().where("count > 1").select("window")
    start = F.col("first") + F.col("place")
    counted = single.join(twice, "window").select("key", start.alias("first"), start.alias("last"))
    return whole.unionByName(sorted_parts).unionByName(counted)


def _anchored_pieces(length: int):
    """Cut runs into pieces whose windows all have the same first occurrence of the anchor.

    A piece holds the bytes of its windows; ``first`` is the start of its first
    window and ``at`` the place of the anchor within the piece.
    """

    @F.arrow_udf("array<struct<anchor:long, crowded:boolean, first:long, at:int, piece:binary>>")
    def pieces(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for value, spans in zip(texts, ranges, strict=True):
            data, out = value.as_py().encode(), []
            anchors, crowded, firsts, lasts = (spans.values.field(f).to_numpy(zero_copy_only=False) for f in ("anchor", "crowded", "first", "last"))
            for k in range(0, len(anchors), _SPANS):
                some = slice(k, k + _SPANS)
                sizes = lasts[some] + length - firsts[some]
                begins = np.cumsum(sizes) - sizes
                joined = b"".join(data[a : b + length] for a, b in zip(firsts[some].tolist(), lasts[some].tolist(), strict=True))
                grams = span_hashes(np.frombuffer(joined, np.uint8), (_GRAM,))[0].view(np.int64)
                found = np.flatnonzero(grams == np.repeat(anchors[some], sizes)[: len(grams)])
                owner = np.searchsorted(begins, found, "right") - 1
                places = found - begins[owner] + firsts[some][owner]
                previous = -1
                for span, place in zip((owner + k).tolist(), places.tolist(), strict=True):
                    start = int(firsts[span]) if span != previous else start
                    stop = min(int(lasts[span]), place)
                    if start <= stop:
                        out.append((int(anchors[span]), bool(crowded[span]), start, place - start, data[start : stop + length]))
                    start, previous = place + 1, span
            rows.append([dict(zip(("anchor", "crowded", "first", "at", "piece"), x, strict=True)) for x in out])
        kind = pa.struct([("anchor", pa.int64()), ("crowded", pa.bool_()), ("first", pa.int64()), ("at", pa.int32()), ("piece", pa.binary())])
        return pa.array(rows, pa.list_(kind))

    return pieces


def shallow_groups(strings: list[bytes], shallow: int) -> Iterator[list[int]]:
    """Multikey quicksort by the first ``shallow`` bytes; gives each group of strings that share them, in order."""
    todo = [(list(range(len(strings))), 0)]
    while todo:
        members, depth = todo.pop()
        if len(members) < 2:
            continue
        if depth >= shallow:
            yield members
            continue
        end = min(depth + 8, shallow)
        pivot = strings[members[len(members) // 2]][depth:end]
        less, same, more = [], [], []
        for i in members:
            part = strings[i][depth:end]
            (same if part == pivot else less if part < pivot else more).append(i)
        todo += [(more, depth), (same, end), (less, depth)]


def common_prefix(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def blind_trie(strings: list[bytes], members: list[int]) -> tuple | list[int]:
    """A trie that keeps only the depths where strings part.

    An inner node is ``(depth, children by next byte)``, a leaf the list of
    equal strings. An insertion descends without comparing, then compares
    with the one string it arrives at. Byte -1 stands for a string's end.
    """

    def letter(i: int, depth: int) -> int:
        return strings[i][depth] if depth < len(strings[i]) else -1

    root: tuple | list[int] = [members[0]]
    for i in members[1:]:
        node, path = root, []
        while isinstance(node, tuple):
            path.append(node)
            node = node[1].get(letter(i, node[0])) or next(iter(node[1].values()))
        other = node[0]
        if strings[i] == strings[other]:
            node.append(i)
            continue
        depth = common_prefix(strings[i], strings[other])
        below = node
        while path and path[-1][0] > depth:
            below = path.pop()
        if path and path[-1][0] == depth:
            path[-1][1][letter(i, depth)] = [i]
            continue
        parting = (depth, {letter(other, depth): below, letter(i, depth): [i]})
        if path:
            path[-1][1][letter(i, path[-1][0])] = parting
        else:
            root = parting
    return root


def repeated_offsets(before: list[bytes], after: list[bytes], length: int) -> dict[int, int]:
    """For strings cut in two at an anchor, which windows around the anchor stand in another string too.

    ``before`` is read backwards from the anchor. Bit d of a string's result is
    set when its window that starts d bytes before the anchor repeats.
    """
    found: dict[int, int] = {}

    def visit(node: tuple | list[int]) -> list[int]:
        if isinstance(node, tuple):
            depth, below = node[0], [i for child in node[1].values() for i in visit(child)]
        else:
            depth, below = len(after[node[0]]), node
        if len(below) > 1:
            below = sorted(below, key=before.__getitem__)
            for a, b in itertools.pairwise(below):
                reach = common_prefix(before[a], before[b])
                if reach >= length - depth:
                    bits = (2 << reach) - (1 << max(0, length - depth))
                    found[a] = found.get(a, 0) | bits
                    found[b] = found.get(b, 0) | bits
        return below

    for members in shallow_groups(after, _GRAM):
        visit(blind_trie(after, members))
    return found


def _sort_pieces(length: int):
    """Find the repeated windows of pieces that come sorted by anchor."""

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        before = [piece[:at][::-1] for _, _, _, at, piece in rows]
        after = [piece[at:] for _, _, _, at, piece in rows]
        out = []
        for i, bits in repeated_offsets(before, after, length).items():
            key, _, first, at, _ = rows[i]
            low = 0
            while bits:
                skip = (bits & -bits).bit_length() - 1
                bits >>= skip
                low += skip
                run = (~bits & (bits + 1)).bit_length() - 1
                out.append((key, first + at - low - run + 1, first + at - low))
                bits >>= run
                low += run
        columns = zip(*out, strict=True) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(batch.column(c).to_pylist() for c in ("key", "anchor", "first", "at", "piece")), strict=True)
            # The last anchor may go on in the next batch.
            cut = len(held)
            while cut and held[cut - 1][1] == held[-1][1]:
                cut -= 1
            if cut:
                yield compare(held[:cut])
                held = held[cut:]
        if held:
            yield compare(held)

    return run


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", *, length: int = 200) -> DataFrame:
    """All documents with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte covered by a string of ``length`` bytes (at least 32) that also
    starts anywhere else goes, whichever copy it is in. Null texts are empty.
    Columns of the added names are replaced. Every row is a text of its own, also
    where keys repeat or are missing.
    """
    limit_batches(docs.sparkSession)
    if not has_unique_keys(docs, key):
        return remove_repeated_passages(numbered_rows(docs), ROW, text, length=length).drop(ROW)
    ranges = repeated_ranges(docs, key, text, length).groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("first", "last")).alias("_ranges"))

    @F.arrow_udf("struct<kept:binary, n_bytes:long, n_removed:long, n_spans:long>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for value, spans in zip(texts, ranges, strict=True):
            data = (value.as_py() or "").encode()
            kept, n = data, 0
            if spans.is_valid:
                covered = np.zeros(len(data) + 1, np.int64)
                np.add.at(covered, spans.values.field("first").to_numpy(), 1)
                np.subtract.at(covered, spans.values.field("last").to_numpy() + length, 1)
                gone = np.cumsum(covered[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                n = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((kept, len(data), len(data) - len(kept), n))
        columns = zip(*out, strict=True) if out else ((), (), (), ())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), *[pa.int64()] * 3), strict=True)], names=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.drop("kept", "n_bytes", "n_removed", "n_spans").join(ranges, F.col(key) == F.col("_key"), "left")
    return joined.withColumn("_cut", cut(text, "_ranges")).select("*", "_cut.*").drop("_cut", "_key", "_ranges")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report for each document how much of it repeats elsewhere, and a digest of what remains."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
