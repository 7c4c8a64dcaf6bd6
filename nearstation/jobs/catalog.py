"""Jobs over the station metadata and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearstation.io import new_run_dir
from nearstation.jobs.common import Inputs
from nearstation.operators import audits, catalog as cat
from nearstation.plans import catalog_build
from nearstation.policy import QualityPolicy, current_year
from nearstation.sources.catalog_csv import scan_catalog as read_search_columns


def scan_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station rows, one per non-blank line of the fixed-width station file."""
    return Inputs(spark, tables_dir).stations()


def scan_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-blank inventory line: station, element, first and last year."""
    return Inputs(spark, tables_dir).inventory()


def join_station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station metadata joined to the inventory on id and both coordinates."""
    return Inputs(spark, tables_dir).joined()


def filter_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined metadata once per element set (all, no_tavg, temps, tmax) holding its element."""
    return cat.filter_elements(Inputs(spark, tables_dir).joined())


def profile_element_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and non-null count per column for each element set, empty sets included."""
    return cat.profile_element_sets(spark, cat.filter_elements(Inputs(spark, tables_dir).joined()))


def write_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both catalogs as CSV and report the rows written to each."""
    inp = Inputs(spark, tables_dir)
    out = new_run_dir(spark, "write_catalog")
    return catalog_build.write_catalogs(spark, inp.table("station_lines"), inp.table("inventory_lines"), out)


def scan_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the TMAX catalog, then read it back into the six search columns."""
    inp = Inputs(spark, tables_dir)
    out = new_run_dir(spark, "scan_catalog")
    catalog_build.write_catalogs(spark, inp.table("station_lines"), inp.table("inventory_lines"), out).collect()
    return read_search_columns(spark, f"{out}/catalog_tmax")


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse both metadata files, write both catalogs, and return the TMAX catalog read back."""
    inp = Inputs(spark, tables_dir)
    out = new_run_dir(spark, "build_catalog")
    return catalog_build.build_catalog(spark, inp.table("station_lines"), inp.table("inventory_lines"), out)


def filter_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows whose record reaches at least last year."""
    return cat.filter_active(Inputs(spark, tables_dir).catalog(), current_year())


def filter_long_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows whose record starts no later than the default first year."""
    return cat.filter_long_record(Inputs(spark, tables_dir).catalog(), QualityPolicy().first_year)


def station_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short coordinate label per distinct catalog station location."""
    return cat.station_labels(Inputs(spark, tables_dir).catalog())


def coordinate_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory lines lost by the catalog join because their coordinates match no line of that station."""
    inp = Inputs(spark, tables_dir)
    return audits.coordinate_mismatch_audit(inp.stations(), inp.inventory())


def duplicate_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids listed on more than one metadata line, with the number of distinct versions."""
    return audits.duplicate_station_lines(Inputs(spark, tables_dir).stations())
