"""Prepare a document table for training: filter it, mix its sources and deal it into shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearstation.io import new_run_dir, read_table, write_parquet
from nearstation.llm.benchmark_leaks import drop_contaminated
from nearstation.llm.near_duplicates import drop_near_duplicates
from nearstation.llm.shuffled_shards import assign_shards
from nearstation.llm.source_mix import mix_documents
from nearstation.llm.toxicity import drop_toxic

SHARDS = 8


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop abusive documents, as learned from the ``labels`` table."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source gives its target number of words."""
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every row its shard and its slot in a reproducible shuffle."""
    return assign_shards(docs, ["doc_id"], SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next reads it."""
    run_dir = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, tables_dir), f"{run_dir}/stage-{number}")
    return docs
