"""Telling the rows of a table apart when its key may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstation.io import new_run_dir, write_parquet

ROW = "_row"


def has_unique_keys(docs: DataFrame, key: str) -> bool:
    """Whether every row has a key of its own. Only keys are shuffled, and two numbers fetched."""
    counts = docs.select(F.col(key).alias("key")).groupBy("key").count()
    found = counts.agg(F.max("count").alias("most"), F.count_if(F.col("key").isNull()).alias("missing")).first()
    return (found.most or 0) <= 1 and not found.missing


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in column ``_row``.

    The numbers hold only once they are written, as another scan could deal them differently.
    """
    return write_parquet(docs.withColumn(ROW, F.monotonically_increasing_id()), new_run_dir(docs.sparkSession, "numbered"))
