"""Deal documents into shards in a reproducible random order.

Rows are numbered in the order of their key. A keyed Feistel network permutes
those numbers; numbers outside the table are encrypted again until they fall
inside (cycle walking), so the result is a permutation of exactly the table's
rows. Position ``p`` of the shuffled order is slot ``p // shards`` of shard
``p % shards``: shard sizes differ by one row at most, slots have no gaps, and
both can be computed for any row number without looking at other rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from nearstation.io import new_run_dir, read_table, write_parquet
from nearstation.llm.text_arrays import mix64

_ROUNDS = 6


def permute(rows: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """The position of each row number in a pseudo-random order of ``range(total)``."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix64(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % 2**32) * np.uint64(_ROUNDS + 1))
    out = rows.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        value = out[walking]
        left, right = value >> half, value & mask
        for key in keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def number_rows(df: DataFrame, order_by: list[str], label: str = "numbered") -> tuple[DataFrame, int]:
    """Add ``_row``, each row's number from 0 in the given order, and return the row count too.

    Rows that tie in ``order_by`` are ordered by a hash of all their columns,
    so only identical rows are interchangeable. The sorted rows are written
    once to the shared folder; offsets come from one count per partition.
    """
    hashed = [f.name for f in df.schema if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    keys = [*(F.col(c) for c in order_by), F.xxhash64(*hashed)]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = write_parquet(ordered.withColumn("_at", F.monotonically_increasing_id()), new_run_dir(df.sparkSession, label))
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_count"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"))
    # One row for each written partition.
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    row = F.col("_offset") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return numbered.withColumn("_row", row).drop("_part", "_offset", "_at"), placed.count()


def assign_shards(df: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """All rows and columns of ``df`` with ``shard`` (int) and ``slot`` (long).

    Columns of those names are replaced. Repeated rows each get a place of
    their own; null keys sort first. An empty table stays empty.
    """
    numbered, total = number_rows(df.drop("shard", "slot"), order_by)

    @F.arrow_udf("long")
    def position(rows: pa.Array) -> pa.Array:
        return pa.array(permute(rows.to_numpy(zero_copy_only=False), total, seed))

    placed = numbered.withColumn("_position", position("_row"))
    return placed.withColumns(
        {"shard": (F.col("_position") % shards).cast("int"), "slot": F.floor(F.col("_position") / shards).cast("long")}
    ).drop("_row", "_position")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of eight shuffled shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs, ["doc_id"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
