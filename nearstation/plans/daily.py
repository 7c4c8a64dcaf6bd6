"""Clean daily series: from the delivery log, and from the raw per-station files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearstation.io import write_parquet
from nearstation.operators.cleaning import SERIES_COLUMNS, clean_series, daily_series
from nearstation.policy import AS_CODED
from nearstation.sources.deliveries import current_records_by_year
from nearstation.sources.station_files import scan_daily


def clean_daily(daily_rows: DataFrame, min_days: int = 15, semantics: str = AS_CODED) -> DataFrame:
    """Every station's clean °F series from the current records, complete years plus the latest."""
    return clean_series(daily_series(current_records_by_year(daily_rows)), min_days, semantics)


def write_clean_daily(daily_rows: DataFrame, out_dir: str, min_days: int = 15) -> DataFrame:
    """Write the clean series as a table partitioned by station and return it read back.

    Rows are first distributed by station so each station's folder gets its
    files from one task; a station's current series is one row per day, so
    even the largest station stays a modest task.
    """
    current = write_parquet(current_records_by_year(daily_rows), f"{out_dir}/current")
    clean = clean_series(daily_series(current), min_days, AS_CODED).repartition("station_id")
    return write_parquet(clean, f"{out_dir}/clean_daily", partition_by=["station_id"]).select(*SERIES_COLUMNS)


def clean_station_files(station_files: DataFrame, min_days: int = 15) -> DataFrame:
    """Clean series from raw per-station files; repeated lines count twice, as read."""
    return clean_series(daily_series(scan_daily(station_files)), min_days, AS_CODED)


def write_clean_station_files(station_files: DataFrame, out_dir: str, min_days: int = 15) -> DataFrame:
    """Write the clean series of the raw files and return it read back."""
    return write_parquet(clean_station_files(station_files, min_days), f"{out_dir}/clean_station_files").select(*SERIES_COLUMNS)
