"""Mix documents so that each source gives a set number of words.

Every document has a fixed pseudo-random hash. Words are summed by source and
hash bucket; the running sum over a source's buckets shows in which bucket its
budget ends. Only the documents of that boundary bucket are summed again, by
the next bits of their hash, until the boundary is one document wide. The mix
is then a plain filter: a document is taken if its hash lies below its source's
threshold. No document is sorted, and reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nearstation.io import new_run_dir, read_table, write_parquet

_BITS = 12
_LEVELS = 4


def word_count(text: str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Words wanted from each source: ``source, source_size, target``.

    Sources in code-point order (null last) take the ``weights`` in turn and
    split ``share`` times all words by them. A target stops at ``max_epochs``
    times its source's words; what is left over goes to the other sources by
    weight. With targets ``min(cap, weight * level)``, the level that spends
    the whole budget is the largest one asked for by any set of capped sources.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    capped = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(capped), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(capped), F.lit(0.0))
    return (
        weighed.withColumn("asked", left / open_weight)
        .withColumn("level", F.max("asked").over(everything))
        .select("source", "source_size", F.greatest(F.lit(0.0), F.least("cap", F.col("weight") * F.col("level"))).alias("target"))
    )


def _bits(level: int) -> Column:
    """The hash's leading bits down to ``level``."""
    return F.shiftrightunsigned("hash", 64 - _BITS * level)


def hash_thresholds(sizes: DataFrame, targets: DataFrame, run_dir: str) -> DataFrame:
    """For each source the whole epochs it gives, and the hash below which one more copy is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    cuts = targets.withColumns(
        {"epochs": whole, "budget": F.col("target") - whole * F.col("source_size"), "threshold": F.lit(0).cast("long")}
    )
    cuts = write_parquet(cuts, f"{run_dir}/cuts-0")
    for level in range(1, _LEVELS + 1):
        # Documents of the boundary bucket so far; on the first level, all.
        edge = cuts.select(F.col("source").alias("edge_source"), F.col("threshold").alias("edge"))
        inside = F.col("source").eqNullSafe(F.col("edge_source"))
        if level > 1:
            inside &= _bits(level - 1) == F.col("edge")
        sums = sizes.join(edge, inside).groupBy("source", _bits(level).alias("bucket")).agg(F.sum("size").alias("words"))
        before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn("below", F.coalesce(F.sum("words").over(before), F.lit(0))).withColumnRenamed("source", "edge_source")
        # The last bucket that starts within the budget holds the boundary.
        ends = (
            sums.join(cuts.select("source", "budget"), F.col("source").eqNullSafe(F.col("edge_source")))
            .where(F.col("below") <= F.col("budget"))
            .groupBy("edge_source")
            .agg(F.max_by(F.struct("bucket", "below", "words"), "bucket").alias("end"))
        )
        cuts = cuts.join(ends, F.col("source").eqNullSafe(F.col("edge_source")), "left").select(
            "source", "source_size", "target", "epochs",
            (F.col("budget") - F.coalesce("end.below", F.lit(0))).alias("budget"),
            F.coalesce("end.bucket", F.lit(0)).alias("threshold"),
            F.coalesce("end.words", F.lit(0)).alias("words"),
        )
        cuts = write_parquet(cuts, f"{run_dir}/cuts-{level}")
    # The last bucket is taken if that comes nearer to the target than leaving it.
    nearer = (F.col("budget") * 2 > F.col("words")).cast("long")
    return cuts.select("source", "source_size", "target", "epochs", (F.col("threshold") + nearer).alias("threshold"))


def mix_plan(
    docs: DataFrame, *, key: str = "doc_id", source: str = "source", text: str = "text",
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: int = 2, seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: ``key, size, source_size, target, copies``.

    Null and empty texts have size 0. Rows with equal keys are taken or left
    together. Documents without a source form a source of their own.
    """
    run_dir = new_run_dir(docs.sparkSession, "mix")
    sizes = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"), F.xxhash64(key, F.lit(seed)).alias("hash")
    )
    sizes = write_parquet(sizes, f"{run_dir}/sizes")
    targets = source_targets(sizes, weights, share, max_epochs)
    cuts = hash_thresholds(sizes, targets, run_dir).withColumnRenamed("source", "cut_source")
    taken = (_bits(_LEVELS) < F.col("threshold")).cast("long")
    return sizes.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).select(
        F.col("key").alias(key), "size", "source_size", "target", F.least(F.col("epochs") + taken, F.lit(max_epochs)).alias("copies")
    )


def mix_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, with its columns unchanged."""
    copies = mix_plan(docs, key=key, **options).groupBy(F.col(key).alias("_key")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies.where("_copies > 0"), F.col(key).eqNullSafe(F.col("_key")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report for each document how many words the production mix takes from it."""
    plan = mix_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
