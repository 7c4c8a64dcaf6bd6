"""Tables updated one epoch at a time and read back merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class LatestPerKeyTable:
    """Rows keyed by ``key``; reading keeps, per key, the row of the latest epoch.

    ``write(df, epoch)`` replaces the partition ``epoch=<n>`` only. The
    reader takes each key's row from its greatest epoch, so a later epoch
    updates a key and re-running an epoch changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        self.spark = spark
        self.path = path
        self.key = key

    def write(self, df: DataFrame, epoch: int) -> None:
        """Replace the folder ``epoch=<n>`` with ``df``; other epochs are untouched."""
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={int(epoch)}")

    def read(self) -> DataFrame:
        stored = self.spark.read.parquet(self.path)
        values = [c for c in stored.columns if c not in self.key and c != "epoch"]
        latest = stored.groupBy(*self.key).agg(F.max(F.struct("epoch", *values)).alias("_r"))
        return latest.select(*self.key, *[F.col(f"_r.{c}").alias(c) for c in values])
