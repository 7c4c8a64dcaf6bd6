"""The station catalog: metadata joined to the element inventory, and its filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstation.functions.labels import coordinate_label
from nearstation.sources.catalog_csv import CATALOG_COLUMNS

# The element sets of the catalog build, by name.
ELEMENT_SETS = {
    "all": ["TAVG", "TMAX", "TMIN", "PRCP", "SNOW"],
    "no_tavg": ["TMAX", "TMIN", "PRCP", "SNOW"],
    "temps": ["TMAX", "TMIN"],
    "tmax": ["TMAX"],
}
SET_NAMES = list(ELEMENT_SETS)

JOIN_COLUMNS = [
    "station_id", "latitude", "longitude", "elevation", "name", "other1", "other2",
    "country", "element", "first_year", "last_year",
]
PROFILED_COLUMNS = ["station_id", "latitude", "longitude", "name", "element", "first_year", "last_year"]


def join_station_inventory(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Inner equi-join on id, latitude and longitude; nulls never match.

    A station whose inventory coordinates differ, even slightly, gives no
    row; repeated rows on either side multiply.
    """
    s = stations.select("station_id", "latitude", "longitude", "elevation", "name", "other1", "other2")
    i = inventory.select("station_id", "latitude", "longitude", "country", "element", "first_year", "last_year")
    return s.join(i, ["station_id", "latitude", "longitude"], "inner").select(*JOIN_COLUMNS)


def _sets_of_element(element):
    """The names of the sets that hold ``element``, as an array (empty if none)."""
    expr = None
    for el in sorted({e for members in ELEMENT_SETS.values() for e in members}):
        names = F.array(*[F.lit(s) for s in SET_NAMES if el in ELEMENT_SETS[s]])
        expr = F.when(element == el, names) if expr is None else expr.when(element == el, names)
    return expr.otherwise(F.array().cast("array<string>"))


def filter_elements(joined: DataFrame) -> DataFrame:
    """One row per joined row and element set holding its element, in one pass."""
    return joined.select(
        F.explode(_sets_of_element(F.col("element"))).alias("set_name"), *CATALOG_COLUMNS
    )


def profile_element_sets(spark: SparkSession, by_set: DataFrame) -> DataFrame:
    """Row count and non-null count per column for every set, empty sets included."""
    counts = by_set.groupBy("set_name").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(f"n_{c}") for c in PROFILED_COLUMNS]
    )
    names = spark.createDataFrame([(s,) for s in SET_NAMES], "set_name string")
    return names.join(counts, "set_name", "left").select(
        "set_name",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ["n_rows"] + [f"n_{c}" for c in PROFILED_COLUMNS]],
    )


def element_set(joined: DataFrame, set_name: str) -> DataFrame:
    """The catalog rows of one element set, without the set name."""
    return joined.where(F.col("element").isin(ELEMENT_SETS[set_name])).select(*CATALOG_COLUMNS)


def tmax_catalog(joined: DataFrame) -> DataFrame:
    """The searchable catalog: joined rows whose element is exactly TMAX."""
    return element_set(joined, "tmax")


def filter_active(catalog: DataFrame, as_of_year: int) -> DataFrame:
    """Catalog rows whose record reaches at least the year before ``as_of_year``."""
    return catalog.where(F.col("last_year") >= as_of_year - 1)


def filter_long_record(catalog: DataFrame, first_year: int) -> DataFrame:
    """Catalog rows whose record starts no later than ``first_year``."""
    return catalog.where(F.col("first_year") <= first_year)


def station_labels(catalog: DataFrame) -> DataFrame:
    """A coordinate label per distinct station location of the catalog."""
    located = catalog.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.select("station_id", "latitude", "longitude").distinct().withColumn(
        "label", coordinate_label(F.col("latitude"), F.col("longitude"))
    )


def searchable_stations(catalog: DataFrame, as_of_year: int) -> DataFrame:
    """Distinct station locations active last year, with their earliest catalog start.

    A request may use a station when some catalog row of it is active and
    starts no later than the request's first year, that is when
    ``min_first_year`` is at most that year.
    """
    return (
        filter_active(catalog, as_of_year)
        .groupBy("station_id", "name", "latitude", "longitude")
        .agg(F.min("first_year").alias("min_first_year"))
    )
