"""Short text labels for coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_decimal(value: Column) -> Column:
    """A double rounded to two decimals by its exact binary value, in its shortest form.

    ``format_number`` rounds the exact binary value half-even, so 2.675
    gives 2.67; reading that back as a double and printing it gives the
    shortest text with at least one decimal, such as ``45.6`` or ``45.0``.
    """
    rounded = F.regexp_replace(F.format_number(value, 2), ",", "")
    return rounded.cast("double").cast("string")


def coordinate_label(lat: Column, lon: Column) -> Column:
    """``'<lat> latitude <lon> longitude'`` with both numbers in short form."""
    return F.concat(short_decimal(lat), F.lit(" latitude "), short_decimal(lon), F.lit(" longitude"))
