"""Great-circle distance and the grid used to pair points with nearby stations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles used for all distances.
EARTH_RADIUS_MILES = 3956.0

# Grid cell sizes in degrees: powers of two from 1/64 to 512. A search box of
# half-width r uses the smallest cell at least r wide, so it covers at most
# three cells per axis for typical radii and never more than four.
GRID_LEVELS = list(range(-6, 10))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in miles between two points given in degrees.

    Degrees become radians before subtracting; the haversine term is capped
    at 1 so rounding cannot push ``asin`` out of its domain, while a missing
    coordinate stays missing.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    l1, l2 = F.radians(lon1), F.radians(lon2)
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2.0) * F.asin(F.sqrt(a)) * F.lit(EARTH_RADIUS_MILES)


def grid_level(radius: Column) -> Column:
    """Exponent of the smallest grid cell that is at least ``radius`` wide."""
    return F.ceil(clamp(F.log2(radius), float(GRID_LEVELS[0]), float(GRID_LEVELS[-1]))).cast("int")


def cell_size(level: Column) -> Column:
    return F.pow(F.lit(2.0), level)


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def cell_index(coord: Column, size: Column) -> Column:
    return F.floor(coord / size).cast("long")
