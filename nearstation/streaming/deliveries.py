"""Keeping the current daily table, and station verdicts, up to date as deliveries stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearstation.operators.quality import station_verdict
from nearstation.plans.search import record_profile
from nearstation.policy import QualityPolicy, current_year
from nearstation.sources.deliveries import CurrentDailyTable, with_parsed_date
from nearstation.streaming.tables import LatestPerKeyTable


def delivery_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """New delivery files matching ``path`` (a folder or a pattern) as a stream of daily rows."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _valid(batch: DataFrame) -> DataFrame:
    return with_parsed_date(batch).where(F.col("obs_date").isNotNull())


# Micro-batches between two compactions of the current table.
COMPACT_EVERY = 50


def _upsert(table: CurrentDailyTable, batch: DataFrame, epoch: int, compact_every: int) -> None:
    """Apply one micro-batch, and fold the table's epochs into a new base now and then."""
    table.upsert(batch, epoch)
    if (epoch + 1) % compact_every == 0:
        table.compact()


def start_current_daily(stream: DataFrame, table: CurrentDailyTable, checkpoint_dir: str,
                        available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Upsert every micro-batch of deliveries into ``table``.

    Late rows are never dropped: a delivery replaces the current value
    whenever it is the latest by (loaded_at, batch_id, line_no), whatever
    the day it describes.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        _upsert(table, batch, epoch, compact_every)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_station_verdicts(stream: DataFrame, table: CurrentDailyTable, verdicts: LatestPerKeyTable,
                           checkpoint_dir: str, policy: QualityPolicy = QualityPolicy(),
                           as_of_year: int | None = None, available_now: bool = True,
                           compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Upsert deliveries, then re-judge only the stations the micro-batch touched.

    Without ``as_of_year``, each micro-batch is judged as of the year in which it runs.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        y = current_year() if as_of_year is None else as_of_year
        batch.persist()
        try:
            _upsert(table, batch, epoch, compact_every)
            touched = _valid(batch).select("station_id").distinct()
            current = table.read(touched)
            verdicts.write(station_verdict(record_profile(current, policy.semantics), policy, y), epoch)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
