"""The station catalog as CSV: writing it, and reading either of its header forms back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["station_id", "latitude", "longitude", "name", "element", "first_year", "last_year"]
CATALOG_TYPES = {
    "station_id": "string",
    "latitude": "double",
    "longitude": "double",
    "name": "string",
    "element": "string",
    "first_year": "int",
    "last_year": "int",
}

# Header names, lower-cased without underscores, of both catalog forms: ours
# and the older one (ID, Latitude, Longitude, Name, Element, Firstyear,
# Lastyear, led by an unnamed index column that is ignored).
HEADER_ALIASES = {
    "stationid": "station_id",
    "id": "station_id",
    "latitude": "latitude",
    "longitude": "longitude",
    "name": "name",
    "element": "element",
    "firstyear": "first_year",
    "lastyear": "last_year",
}

# Standard CSV quoting: fields with commas or quotes are quoted, quotes doubled.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}

SEARCH_COLUMNS = ["station_id", "name", "latitude", "longitude", "first_year", "last_year"]


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Write catalog rows as CSV with a header row and no index column."""
    catalog.select(*CATALOG_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV in either header form, binding fields by header name."""
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    picked = {}
    for name in raw.columns:
        target = HEADER_ALIASES.get(name.strip().lower().replace("_", ""))
        if target and target not in picked:
            picked[target] = name
    return raw.select(
        *[
            (F.col(f"`{picked[c]}`").cast(CATALOG_TYPES[c]) if c in picked else F.lit(None).cast(CATALOG_TYPES[c])).alias(c)
            for c in CATALOG_COLUMNS
        ]
    )


def scan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The six columns the station search uses, from a catalog CSV of either form."""
    return read_catalog_csv(spark, path).select(*SEARCH_COLUMNS)
