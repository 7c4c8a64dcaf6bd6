"""Answering search requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearstation.operators.spatial import build_requests
from nearstation.plans.search import RESULT_COLUMNS, plan_search
from nearstation.policy import QualityPolicy, current_year
from nearstation.streaming.tables import LatestPerKeyTable


def request_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """New request files matching ``path`` (a folder or a pattern) as a stream of search requests."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def start_search_answers(stream: DataFrame, catalog: DataFrame, profile: DataFrame, answers: LatestPerKeyTable,
                         checkpoint_dir: str, policy: QualityPolicy = QualityPolicy(),
                         as_of_year: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Answer each micro-batch of requests against a static catalog and record profile.

    ``catalog`` and ``profile`` should be stored tables (for example written
    once by the caller), so each micro-batch reads them instead of
    recomputing them. Requests arriving late or out of order are answered
    like any other; an epoch re-run after a restart rewrites the same
    answers.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        y = current_year() if as_of_year is None else as_of_year
        plan = plan_search(build_requests(batch, policy), catalog, profile, semantics=policy.semantics,
                           as_of_year=y, max_candidates=policy.max_candidates, trend_window=policy.trend_window)
        answers.write(plan.results().select(*RESULT_COLUMNS), epoch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
