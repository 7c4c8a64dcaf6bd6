"""Fixed-width station metadata and element inventory files.

Both files arrive as one row per text line (``line_no``, ``line``). Every
line is data; empty and all-blank lines are skipped. Fields are character
slices, so accented names do not shift later fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstation.functions.fixed_width import fixed_width_fields

# Station file layout: name, start, end (0-based, half-open), type.
STATION_LAYOUT = [
    ("station_id", 0, 11, "string"),
    ("latitude", 11, 20, "double"),
    ("longitude", 21, 30, "double"),
    ("elevation", 31, 37, "double"),
    ("name", 38, 72, "string"),
    ("other1", 73, 82, "string"),
    ("other2", 83, 85, "string"),
]

# Inventory file layout; the country code overlaps the start of the id.
INVENTORY_LAYOUT = [
    ("country", 0, 2, "string"),
    ("station_id", 0, 11, "string"),
    ("latitude", 11, 20, "double"),
    ("longitude", 21, 30, "double"),
    ("element", 31, 35, "string"),
    ("first_year", 36, 40, "int"),
    ("last_year", 41, 45, "int"),
]


def _parse(lines: DataFrame, layout) -> DataFrame:
    line = F.col("line")
    return lines.where(F.trim(line) != "").select(
        F.col("line_no").cast("long").alias("line_no"), *fixed_width_fields(line, layout)
    )


def scan_stations(station_lines: DataFrame) -> DataFrame:
    """Typed station rows, one per non-blank metadata line."""
    return _parse(station_lines, STATION_LAYOUT)


def scan_inventory(inventory_lines: DataFrame) -> DataFrame:
    """One row per non-blank inventory line: station, element, first and last year."""
    return _parse(inventory_lines, INVENTORY_LAYOUT)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file's lines as ``line``, read by path in parallel; ``line_no`` is null, as no parser needs it."""
    text = spark.read.text(path, lineSep="\n")
    return text.select(F.lit(None).cast("long").alias("line_no"), F.regexp_replace("value", r"\r\z", "").alias("line"))
