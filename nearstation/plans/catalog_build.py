"""Building the searchable station catalog from the two fixed-width metadata files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstation.operators.catalog import element_set, join_station_inventory
from nearstation.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from nearstation.sources.metadata import scan_inventory, scan_stations

# Written catalogs: file-level name and the element set each holds.
WRITTEN_CATALOGS = [("all", "no_tavg"), ("tmax", "tmax")]


def joined_metadata(station_lines: DataFrame, inventory_lines: DataFrame) -> DataFrame:
    """Parsed station lines joined to parsed inventory lines."""
    return join_station_inventory(scan_stations(station_lines), scan_inventory(inventory_lines))


def write_catalogs(spark: SparkSession, station_lines: DataFrame, inventory_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the TMAX/TMIN/PRCP/SNOW catalog (``all``) and the TMAX-only catalog (``tmax``).

    Returns one row per written catalog with the number of data rows read
    back from the written files.
    """
    joined = joined_metadata(station_lines, inventory_lines)
    counts = None
    for catalog, set_name in WRITTEN_CATALOGS:
        path = f"{out_dir}/catalog_{catalog}"
        write_catalog_csv(element_set(joined, set_name), path)
        written = read_catalog_csv(spark, path).groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
        row = written.select(F.lit(catalog).alias("catalog"), "n_rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def build_catalog(spark: SparkSession, station_lines: DataFrame, inventory_lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse, join and write both catalogs; return the TMAX catalog as read back from storage."""
    write_catalogs(spark, station_lines, inventory_lines, out_dir).collect()
    return read_catalog_csv(spark, f"{out_dir}/catalog_tmax")
