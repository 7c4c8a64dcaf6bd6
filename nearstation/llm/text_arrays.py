"""Words, word hashes and word windows of Arrow string columns, computed with numpy.

Texts are handled as UTF-8 bytes. A 256-entry table maps each byte to its
normalised value, or to 0 where the byte separates words. No Python string is
made per word, and work arrays stay small however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_CHUNK_BYTES = 1 << 20
_HASH_BYTES = 1 << 16  # work arrays of this many elements stay in the processor cache
_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE_VALUES = _rng.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _word_table(separators: Iterator[int]) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    table[list(separators)] = 0
    return table


# Words are runs of anything but ASCII white space, with A-Z lower-cased.
# NUL is a word character, so it takes the otherwise unused value of "A".
SPACED_WORDS = _word_table([0x20, *range(0x09, 0x0E)])
SPACED_WORDS[0] = 0x41
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC_WORDS = _word_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text; null counts as empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """The words of a run of texts: byte spans, and where each text's words begin."""

    data: np.ndarray  # normalised bytes, 0 between words
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # text i holds words offsets[i] to offsets[i + 1]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(out):
            last = max(first + 1, int(np.searchsorted(self.ends, self.starts[first] + _HASH_BYTES)))
            lengths = self.ends[first:last] - self.starts[first:last]
            begins = np.cumsum(lengths) - lengths
            piece = self.data[self.starts[first] : self.ends[last - 1]]
            letters = piece[piece != 0]
            place = np.arange(len(letters)) - np.repeat(begins, lengths)
            values = _BYTE_VALUES[letters] * _PLACE_VALUES[place & 4095]
            if lengths.max() > 4096:
                values *= mix64((place >> 12).astype(np.uint64) + np.uint64(1)) | np.uint64(1)
            out[first:last] = np.add.reduceat(values, begins)
            first = last
        return mix64(out)


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    data = table[data]
    inside = data != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    begins[bounds] = inside[bounds]
    ends[bounds - 1] = inside[bounds - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def text_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``chunk_bytes``; a longer text comes alone."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def windows(hashes: np.ndarray, offsets: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, and the index of each one's first word.

    Windows stay within a text. With ``short``, a text of fewer words, but
    not none, gives one window of all its words.
    """
    counts = np.diff(offsets)
    n = len(hashes) - size + 1
    if n > 0:
        fits = np.zeros(len(hashes), np.int8)
        full = counts >= size
        np.add.at(fits, offsets[:-1][full], 1)
        stops = offsets[1:][full] - size + 1
        np.subtract.at(fits, stops[stops < len(fits)], 1)
        first = np.flatnonzero(np.cumsum(fits[:n], dtype=np.int8))
        total = hashes[:n] * _PLACE_VALUES[0]
        for k in range(1, size):
            total += hashes[k : n + k] * _PLACE_VALUES[k]
        found = mix64(total[first] + np.uint64(size))
    else:
        first, found = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    few = np.flatnonzero((counts > 0) & (counts < size)) if short else ()
    if len(few):
        extra = [
            (hashes[offsets[i] : offsets[i + 1]] * _PLACE_VALUES[: counts[i]]).sum(dtype=np.uint64) + np.uint64(counts[i])
            for i in few
        ]
        first = np.concatenate([first, offsets[few]])
        found = np.concatenate([found, mix64(np.array(extra, np.uint64))])
        order = np.argsort(first, kind="stable")
        first, found = first[order], found[order]
    return found, first


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a shorter text is one shingle."""
    for data, offsets in text_chunks(texts):
        found = split_words(data, offsets, SPACED_WORDS)
        hashes, first = windows(found.hashes(), found.offsets, words, short=True)
        bounds = np.searchsorted(first, found.offsets)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[a:b])


def limit_batches(spark: SparkSession) -> None:
    """Let this session send texts to Python in batches of at most 8 MB.

    Spark's usual 64 MB are held several times over, in the JVM and in Python,
    for each task of an executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
