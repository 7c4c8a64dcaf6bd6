"""Streaming jobs equal their batch counterparts, across several files, replays and a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from nearstation.jobs import daily_sql, search_sql
from nearstation.jobs.common import Inputs
from nearstation.sources.deliveries import CurrentDailyTable
from nearstation.streaming.deliveries import delivery_stream, start_current_daily, start_station_verdicts
from nearstation.streaming.requests import request_stream, start_search_answers
from nearstation.streaming.tables import LatestPerKeyTable
from tests.conftest import compare_with_sql, data_dir, duck


def _land(df, landing: str, parts: int, name: str) -> None:
    """Write ``df`` into ``landing`` as ``parts`` files ordered by a timestamp range each."""
    order = "loaded_at" if "loaded_at" in df.columns else "requested_at"
    df.repartitionByRange(parts, order).write.mode("append").parquet(f"{landing}/{name}")


def test_current_daily_stream_equals_merge_with_restart_and_replay(spark):
    tables_dir = data_dir("odd")
    rows = spark.read.parquet(f"{tables_dir}/daily_rows.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table = f"{work}/landing", CurrentDailyTable(spark, f"{work}/current")
    os.makedirs(landing)
    early = rows.where(F.col("loaded_at") < F.lit("2026-06-01").cast("timestamp"))
    late = rows.where(F.col("loaded_at") >= F.lit("2026-06-01").cast("timestamp"))
    _land(early, landing, 3, "a")
    stream = delivery_stream(spark, f"{landing}/*", rows.schema, files_per_batch=1)
    start_current_daily(stream, table, f"{work}/ckpt").awaitTermination()
    # New files, including one batch of early rows landing again, then a restart.
    _land(late, landing, 2, "b")
    _land(early.limit(500), landing, 1, "c")
    start_current_daily(delivery_stream(spark, f"{landing}/*", rows.schema, files_per_batch=1), table, f"{work}/ckpt").awaitTermination()
    assert len(table.epochs()) == 6
    compare_with_sql(table.read(), duck(tables_dir), daily_sql.MERGE_DAILY_DELIVERIES_SQL)


def test_station_verdict_stream_equals_batch_verdict(spark):
    tables_dir = data_dir("odd")
    rows = spark.read.parquet(f"{tables_dir}/daily_rows.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(rows, f"{work}/landing", 3, "a")
    table = CurrentDailyTable(spark, f"{work}/current")
    verdicts = LatestPerKeyTable(spark, f"{work}/verdicts", ["station_id"])
    stream = delivery_stream(spark, f"{work}/landing/*", rows.schema)
    start_station_verdicts(stream, table, verdicts, f"{work}/ckpt").awaitTermination()
    compare_with_sql(verdicts.read(), duck(tables_dir), daily_sql.STATION_VERDICT_SQL)


def test_request_stream_equals_load_nearest(spark):
    tables_dir = data_dir("sf0.1")
    inp = Inputs(spark, tables_dir)
    requests = inp.table("search_requests")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(requests, f"{work}/landing", 3, "a")
    catalog = inp.catalog()
    profile = inp.profile()
    answers = LatestPerKeyTable(spark, f"{work}/answers", ["request_id"])
    stream = request_stream(spark, f"{work}/landing/*", requests.schema)
    start_search_answers(stream, catalog, profile, answers, f"{work}/ckpt").awaitTermination()
    compare_with_sql(answers.read(), duck(tables_dir), search_sql.LOAD_NEAREST_SQL)


def test_compaction_keeps_the_current_table(spark):
    tables_dir = data_dir("odd")
    rows = spark.read.parquet(f"{tables_dir}/daily_rows.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table = f"{work}/landing", CurrentDailyTable(spark, f"{work}/current")
    cut = F.lit("2026-06-01").cast("timestamp")
    _land(rows.where(F.col("loaded_at") < cut), landing, 2, "a")
    start_current_daily(delivery_stream(spark, f"{landing}/*", rows.schema, files_per_batch=1), table, f"{work}/ckpt").awaitTermination()
    table.compact()
    _land(rows.where(F.col("loaded_at") >= cut), landing, 2, "b")
    start_current_daily(delivery_stream(spark, f"{landing}/*", rows.schema, files_per_batch=1), table, f"{work}/ckpt").awaitTermination()
    con = duck(tables_dir)
    compare_with_sql(table.read(), con, daily_sql.MERGE_DAILY_DELIVERIES_SQL)
    table.compact()
    compare_with_sql(table.read(), con, daily_sql.MERGE_DAILY_DELIVERIES_SQL)
