"""Inputs shared by the jobs, derived from the raw tables with Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearstation.io import read_table
from nearstation.operators.catalog import tmax_catalog
from nearstation.plans.catalog_build import joined_metadata
from nearstation.plans.search import record_profile
from nearstation.policy import AS_CODED
from nearstation.sources.deliveries import current_records, current_records_by_year
from nearstation.sources.metadata import scan_inventory, scan_stations


class Inputs:
    """The input tables of one folder and the common tables derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    def stations(self) -> DataFrame:
        return scan_stations(self.table("station_lines"))

    def inventory(self) -> DataFrame:
        return scan_inventory(self.table("inventory_lines"))

    def joined(self) -> DataFrame:
        return joined_metadata(self.table("station_lines"), self.table("inventory_lines"))

    def catalog(self) -> DataFrame:
        return tmax_catalog(self.joined())

    def current(self) -> DataFrame:
        return current_records(self.table("daily_rows"))

    def current_by_year(self) -> DataFrame:
        """Current records distributed by (station_id, year), for per-year work."""
        return current_records_by_year(self.table("daily_rows"))

    def profile(self, semantics: str = AS_CODED) -> DataFrame:
        return record_profile(self.current_by_year(), semantics)
