"""Search requests and the spatial side of the search: box pairing, distances, ranking.

Pairing every request with every station is a nested-loop join. Instead
both sides are placed on a grid of square cells: a station lies in one cell
per grid level; a request picks the level whose cell is about half as wide as
its radius or more and covers the few cells its box touches. An equi-join on
(level, cell) then yields a superset of the true pairs, and the strict box
test removes the rest. No pair is produced twice, because a station is in
exactly one cell per level and a request lists each cell once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearstation.functions.geo import GRID_LEVELS, cell_index, cell_size, clamp, grid_level, haversine_miles
from nearstation.io import shuffle_partitions
from nearstation.policy import TREND_YEARS_CAP, QualityPolicy

REQUEST_COLUMNS = [
    "request_id", "ref_latitude", "ref_longitude", "radius_deg", "first_year", "min_days",
    "recent_years", "trend_years", "last_base_year", "base_years", "valid",
]
CANDIDATE_COLUMNS = ["rank", "station_id", "name", "latitude", "longitude", "miles_from_ref"]

# Widening of each request's cell range, in degrees, so that rounding in
# ``x - r`` can never skip a cell holding a station inside the box.
_CELL_MARGIN = 1e-9


def is_valid_point(lat, lon):
    """Both coordinates present, not NaN and within the coordinate ranges."""
    return (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def build_requests(search_requests: DataFrame, policy: QualityPolicy = QualityPolicy(),
                   ignore_request_thresholds: bool = False) -> DataFrame:
    """Resolve each request's thresholds and mark whether it can be searched.

    Null thresholds take the policy's values; trend years are capped at 30.
    With ``ignore_request_thresholds`` every request takes the policy's
    values. A request is valid when its point is a real coordinate and its
    radius is positive.
    """
    th = policy.thresholds()
    cols = {}
    for name, value in th.items():
        dtype = "double" if name == "radius_deg" else "int"
        given = F.lit(None).cast(dtype) if ignore_request_thresholds else F.col(name).cast(dtype)
        cols[name] = F.coalesce(given, F.lit(value).cast(dtype))
    cols["trend_years"] = F.least(cols["trend_years"], F.lit(TREND_YEARS_CAP))
    lat, lon = F.col("ref_latitude"), F.col("ref_longitude")
    radius = cols["radius_deg"]
    valid = is_valid_point(lat, lon) & (radius > 0) & ~F.isnan(radius)
    return search_requests.select(
        "request_id", "ref_latitude", "ref_longitude",
        *[c.alias(n) for n, c in cols.items()],
        F.coalesce(valid, F.lit(False)).alias("valid"),
    ).select(*REQUEST_COLUMNS)


def _decade(year):
    """The decade of a year; all years before 1700 count as one, and so do those after 2099."""
    return F.floor(clamp(year, 1700, 2100) / 10).cast("int")


def box_pairs(requests: DataFrame, stations: DataFrame, key: list[str], copies: int = 16) -> DataFrame:
    """Pair valid requests with the stations strictly inside their boxes.

    ``requests`` has ``key``, ``ref_latitude``, ``ref_longitude``,
    ``radius_deg`` and ``valid``; ``stations`` has ``latitude`` and
    ``longitude`` plus any other columns, all of which are kept. With the
    columns of ``nearest_reach``, stations beyond a request's reach are left out.

    Where requests have ``first_year`` and stations ``min_first_year``, stations
    that start after a request's year are left out as well. Few records are old
    enough for most requests, so requests of one decade meet only stations that
    had started by its end.

    Both tables are small and their pairs are many, so the cells are dealt to a
    set number of partitions, whatever their size in bytes. As many requests can
    name one point or area, ``copies`` splits each cell's requests into that many
    parts, each with its own copy of the cell's stations.
    """
    lat, lon, r = F.col("ref_latitude"), F.col("ref_longitude"), F.col("radius_deg")
    slat, slon = F.col("latitude"), F.col("longitude")
    inside = (F.abs(slat - lat) < r) & (F.abs(slon - lon) < r)
    high, wide, narrowed = r, r, []
    if "lat_reach" in requests.columns:
        high, wide, narrowed = F.least(r, "lat_reach"), F.least(r, "lon_reach"), ["lat_reach", "lon_reach"]
        inside = inside & (F.abs(slat - lat) <= F.col("lat_reach")) & (F.abs(slon - lon) <= F.col("lon_reach"))
    decade, started = F.lit(0), F.lit(0)
    if "min_first_year" in stations.columns and "first_year" in requests.columns:
        decade, started = _decade(F.col("first_year")), _decade(F.col("min_first_year"))
        inside = inside & (F.col("min_first_year") <= F.col("first_year"))
    # Cells of half the box's half-width: fewer pairs fall outside the box.
    level = F.greatest(grid_level(F.greatest(high, wide)) - 1, F.lit(GRID_LEVELS[0]))
    rq = requests.where(F.col("valid")).withColumns({"_lvl": level, "_decade": decade})
    size = cell_size(F.col("_lvl"))
    rq = rq.withColumn(
        "_cy", F.explode(F.sequence(
            cell_index(clamp(lat - high - _CELL_MARGIN, -90.0, 90.0), size),
            cell_index(clamp(lat + high + _CELL_MARGIN, -90.0, 90.0), size))),
    ).withColumn(
        "_cx", F.explode(F.sequence(
            cell_index(clamp(lon - wide - _CELL_MARGIN, -180.0, 180.0), size),
            cell_index(clamp(lon + wide + _CELL_MARGIN, -180.0, 180.0), size))),
    ).withColumn("_copy", F.pmod(F.xxhash64(*key), F.lit(copies)).cast("int"))
    asked = requests.where(F.col("valid")).select(level.alias("_lvl"), decade.alias("_decade")).distinct()
    located = stations.where(slat.isNotNull() & slon.isNotNull() & ~F.isnan(slat) & ~F.isnan(slon))
    st = (
        located.withColumn("_lvl", F.explode(F.array(*[F.lit(v) for v in GRID_LEVELS])))
        .withColumn("_cy", cell_index(clamp(slat, -90.0, 90.0), cell_size(F.col("_lvl"))))
        .withColumn("_cx", cell_index(clamp(slon, -180.0, 180.0), cell_size(F.col("_lvl"))))
        # At most 41 decades for each of len(GRID_LEVELS) levels: a proven bound, so broadcasting is safe.
        .join(F.broadcast(asked), "_lvl").where(started <= F.col("_decade"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    )
    # One number for a cell, decade and copy. Separate columns would spread less: those
    # with one value for all requests take no part in dealing out the rows.
    half = 1 << 14
    cell = (((F.col("_lvl") - GRID_LEVELS[0]) * (2 * half) + F.col("_cy") + half) * (2 * half) + F.col("_cx") + half) * copies + F.col("_copy")
    cell = cell * 256 + F.col("_decade")
    rq, st = (df.withColumn("_cell", cell).drop("_lvl", "_cy", "_cx", "_copy", "_decade") for df in (rq, st))
    partitions = shuffle_partitions(requests.sparkSession)
    pairs = rq.repartition(partitions, "_cell").join(st.repartition(partitions, "_cell").hint("shuffle_hash"), "_cell")
    return pairs.where(inside).drop("_cell", *narrowed)


# Sides of the cells that make up the blocks of ``nearest_reach``: 1/64 to 32 degrees.
_BLOCK_LEVELS = [v for v in GRID_LEVELS if v <= 5]


def nearest_reach(searches: DataFrame, stations: DataFrame, max_candidates: int) -> DataFrame:
    """Add how far each search must look, in degrees, to meet its nearest ``max_candidates`` stations.

    Where stations are dense, a box holds far more of them than are ranked. The
    map is covered with blocks of two by two cells, at several sizes, overlapping
    so that each point lies in the middle of one block of each size. The smallest
    block inside the search's box with enough stations whose record starts early
    enough gives a distance that the nearest ones cannot exceed: that of its
    farthest corner. ``lat_reach`` and ``lon_reach`` are infinite where no block
    has enough, and for boxes that extend over a pole or halfway round the globe.
    """
    size = cell_size(F.col("_lvl"))

    def blocks(coord):
        return F.explode(F.array(cell_index(coord, size), cell_index(coord, size) + 1))

    slat, slon = F.col("latitude"), F.col("longitude")
    placed = stations.where(slat.between(-90.0, 90.0) & slon.between(-180.0, 180.0) & F.col("min_first_year").isNotNull())
    placed = placed.select(slat, slon, "min_first_year", F.explode(F.array(*[F.lit(v) for v in _BLOCK_LEVELS])).alias("_lvl"))
    placed = placed.withColumn("_by", blocks(slat)).withColumn("_bx", blocks(slon))
    in_block = Window.partitionBy("_lvl", "_by", "_bx").orderBy("min_first_year")
    enough = (
        placed.select("_lvl", "_by", "_bx", "min_first_year").withColumn("_n", F.row_number().over(in_block))
        .where(F.col("_n") == max_candidates).select("_lvl", "_by", "_bx", F.col("min_first_year").alias("_from"))
    )

    lat, lon, r = F.col("ref_latitude"), F.col("ref_longitude"), F.col("radius_deg")
    fitting = F.filter(F.array(*[F.lit(v) for v in _BLOCK_LEVELS]), lambda v: cell_size(v) * 1.5 + _CELL_MARGIN < r)
    levels = F.when((F.abs(lat) + r <= 90) & (r <= 180), fitting)
    tried = searches.select("*", F.explode_outer(levels).alias("_lvl"))
    tried = tried.withColumn("_by", F.floor(lat / size + 0.5)).withColumn("_bx", F.floor(lon / size + 0.5))
    # On a map whose degrees of longitude are as long as at the block's edge nearest the equator, no way is too short.
    up, along = size + F.abs(lat - F.col("_by") * size), size + F.abs(lon - F.col("_bx") * size)
    longest = F.cos(F.radians(F.greatest(F.abs(lat) - up, F.lit(0.0))))
    corner = F.radians(F.sqrt(up * up + F.pow(along * longest, 2))) + 1e-8
    nearest = (
        tried.join(enough, ["_lvl", "_by", "_bx"], "left")
        .groupBy(*searches.columns).agg(F.min(F.when(F.col("_from") <= F.col("first_year"), corner)).alias("_reach"))
    )
    sine = F.sin("_reach") / F.cos(F.radians(lat))
    everywhere = F.lit(float("inf"))
    return nearest.select(
        *searches.columns,
        F.coalesce(F.degrees("_reach"), everywhere).alias("lat_reach"),
        F.when(sine < 1, F.degrees(F.asin(sine)) + 1e-7).otherwise(everywhere).alias("lon_reach"),
    )


def with_distance(pairs: DataFrame) -> DataFrame:
    """Add the haversine distance in miles from the request point to the station."""
    return pairs.withColumn(
        "miles_from_ref",
        haversine_miles(F.col("ref_latitude"), F.col("ref_longitude"), F.col("latitude"), F.col("longitude")),
    )


def rank_candidates(pairs: DataFrame, key: list[str], max_candidates: int = 50) -> DataFrame:
    """Rank each request's pairs by distance (to six decimals), then id and coordinates.

    Keeps ranks up to ``max_candidates``. Nothing else is computed over the
    same window, so each task cuts its groups to that many rows before the
    shuffle.
    """
    order = [F.round("miles_from_ref", 6), "station_id", "latitude", "longitude"]
    w = Window.partitionBy(*key).orderBy(*order)
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_candidates)


def closest_with_reference(requests: DataFrame, candidates: DataFrame, key: list[str]) -> DataFrame:
    """Each request's candidates led by a rank-0 reference-point row.

    The reference row carries the point and 0 miles when the request has
    candidates, and null coordinates and miles when it has none.
    """
    has = candidates.select(*key).distinct().withColumn("_has", F.lit(True))
    reference = requests.join(has, key, "left").select(
        *key,
        F.lit(0).alias("rank"),
        F.lit("REFPT").alias("station_id"),
        F.lit("Reference Location").alias("name"),
        F.when(F.col("_has"), F.col("ref_latitude")).alias("latitude"),
        F.when(F.col("_has"), F.col("ref_longitude")).alias("longitude"),
        F.when(F.col("_has"), F.lit(0.0)).alias("miles_from_ref"),
    )
    return reference.unionByName(candidates.select(*key, *CANDIDATE_COLUMNS))
