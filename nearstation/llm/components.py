"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstation.io import write_parquet


def connected_components(links: DataFrame, run_dir: str) -> DataFrame:
    """``node, component`` for every linked node; a component is named by its smallest node.

    ``links`` has two columns of comparable ids. Each pass links every node's
    larger, then its smaller, neighbours to the smallest node it knows, until
    each component is a star. Passes grow with the logarithm of the longest
    chain. Each pass is written to ``run_dir``, so lost executors cost no
    more than the current one.
    """
    a, b = links.columns
    edges = write_parquet(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), f"{run_dir}/links-0")
    state, done, step = None, False, 0
    while not done:
        step += 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = write_parquet(small.where("u != v").distinct(), f"{run_dir}/links-{step}")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        done = state == before
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
