"""Odd input that the readers must take: invented lines, made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from nearstation.functions.fixed_width import fixed_field
from nearstation.functions.geo import grid_level
from nearstation.io import write_parquet
from nearstation.sources.deliveries import CurrentDailyTable
from nearstation.streaming.deliveries import delivery_stream, start_current_daily

ROWS = """station_id string, obs_date string, tmax int, tmin int, tavg int, prcp int, snow int, tmax_attributes string,
    tmin_attributes string, batch_id long, line_no long, loaded_at timestamp"""


def _delivery(date: str, tmax: int):
    import datetime

    return ("00000012345", date, tmax, 1, None, None, None, None, None, 1, tmax, datetime.datetime(2026, 1, 2))


def test_only_plain_decimals_are_numbers(spark):
    texts = ["45.5", "-7", "NaN", "Infinity", "45.5D", "45.5f", "", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    assert [r[0] for r in df.select(fixed_field(F.col("line"), 0, 9, "double")).collect()] == [45.5, -7.0, *[None] * 6]


def test_infinite_radius_has_a_level(spark):
    df = spark.createDataFrame([(float("inf"),), (0.9,), (1e-9,)], "r double")
    assert [r[0] for r in df.select(grid_level(F.col("r"))).collect()] == [9, 0, -6]


def test_tables_keep_their_schema(spark, tmp_path):
    digits = spark.createDataFrame([("00000012345", 1)], "station_id string, n int")
    assert write_parquet(digits, f"{tmp_path}/a", ["station_id"]).first().station_id == "00000012345"
    assert write_parquet(digits.where("n > 1"), f"{tmp_path}/b", ["station_id"]).collect() == []


def test_stream_reads_a_table_stored_as_a_folder_or_a_file(spark, tmp_path):
    rows = spark.createDataFrame([_delivery("2020-01-01", 5), _delivery("2020-01-02", 6), _delivery("bad", 7)], ROWS)
    rows.repartition(3).write.parquet(f"{tmp_path}/daily_rows.parquet")
    table = CurrentDailyTable(spark, f"{tmp_path}/current")
    start_current_daily(delivery_stream(spark, f"{tmp_path}/daily_rows.parque[t]", rows.schema), table, f"{tmp_path}/ckpt").awaitTermination()
    assert sorted(r.tmax for r in table.read().collect()) == [5, 6]


def test_a_log_without_valid_rows_gives_an_empty_table(spark, tmp_path):
    table = CurrentDailyTable(spark, f"{tmp_path}/current")
    table.upsert(spark.createDataFrame([_delivery("2020-02-30", 5)], ROWS), 0)
    assert table.read().collect() == []
