"""Streaming jobs: each treats the tables folder as a landing folder and runs until caught up.

The stream reads the named table's files as they land, so the same job
serves a folder that keeps receiving delivery or request files. With
``availableNow`` it processes everything present and stops; the returned
DataFrame reads the table the stream maintains.

The table and the stream's checkpoint are kept in ``out_dir``. A job started
again with the same folder goes on with the files it has not read yet;
without one, it starts afresh in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearstation.io import new_run_dir, write_parquet
from nearstation.jobs.common import Inputs
from nearstation.sources.deliveries import CurrentDailyTable
from nearstation.streaming.deliveries import delivery_stream, start_current_daily, start_station_verdicts
from nearstation.streaming.requests import request_stream, start_search_answers
from nearstation.streaming.tables import LatestPerKeyTable


def _schema(spark: SparkSession, tables_dir: str, name: str):
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema


def _files(tables_dir: str, name: str) -> str:
    """A pattern that matches only this table, which a stream then reads whether it is one file or a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_daily_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current daily table kept up to date from a stream of delivery files."""
    out = out_dir or new_run_dir(spark, "stream_daily_deliveries")
    stream = delivery_stream(spark, _files(tables_dir, "daily_rows"), _schema(spark, tables_dir, "daily_rows"))
    table = CurrentDailyTable(spark, f"{out}/current_daily")
    start_current_daily(stream, table, f"{out}/checkpoint").awaitTermination()
    return table.read()


def stream_station_verdicts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station verdicts re-judged for the stations each delivery micro-batch touches."""
    out = out_dir or new_run_dir(spark, "stream_station_verdicts")
    stream = delivery_stream(spark, _files(tables_dir, "daily_rows"), _schema(spark, tables_dir, "daily_rows"))
    table = CurrentDailyTable(spark, f"{out}/current_daily")
    verdicts = LatestPerKeyTable(spark, f"{out}/station_verdicts", ["station_id"])
    start_station_verdicts(stream, table, verdicts, f"{out}/checkpoint").awaitTermination()
    return verdicts.read()


def stream_search_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search requests answered as they arrive, against the static catalog and verdicts."""
    out = out_dir or new_run_dir(spark, "stream_search_requests")
    inp = Inputs(spark, tables_dir)
    catalog = write_parquet(inp.catalog(), f"{out}/catalog")
    profile = write_parquet(inp.profile(), f"{out}/station_years")
    stream = request_stream(spark, _files(tables_dir, "search_requests"), _schema(spark, tables_dir, "search_requests"))
    answers = LatestPerKeyTable(spark, f"{out}/answers", ["request_id"])
    start_search_answers(stream, catalog, profile, answers, f"{out}/checkpoint").awaitTermination()
    return answers.read()
