"""Temperature cleaning and unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The no-data marker of daily readings.
NO_DATA = -9999


def clear_sentinel(value: Column) -> Column:
    """The reading as a double, null where it is missing, ``-9999`` or NaN."""
    v = value.cast("double")
    return F.when((v != NO_DATA) & ~F.isnan(v), v)


def midpoint(tmax: Column, tmin: Column) -> Column:
    """Midpoint of the daily extremes; null when either is null."""
    return (tmax + tmin) / 2


def tenths_c_to_f(tenths: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, unrounded, in this order."""
    return tenths / 10 * 9 / 5 + 32
