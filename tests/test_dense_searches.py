"""Searches where stations are dense, and where many requests name one point."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from nearstation.operators import spatial

SEARCH = ["ref_latitude", "ref_longitude", "radius_deg", "first_year"]


@pytest.fixture(scope="module")
def stations(spark):
    # Made-up random stations, crowded around (62, 10).
    rnd = random.Random(3)
    rows = [(f"S{i}", rnd.gauss(62, 1.5), rnd.gauss(10, 3), rnd.choice([1880, 1900, 1950])) for i in range(3000)]
    schema = "station_id string, latitude double, longitude double, min_first_year int"
    return spark.createDataFrame(rows, schema).withColumn("name", F.col("station_id")).cache()


def test_the_nearest_are_found_without_measuring_the_whole_box(spark, stations):
    rnd = random.Random(5)
    asked = [(rnd.gauss(62, 2), rnd.gauss(10, 4), r, y) for r in (0.5, 3.0, 6.0, 20.0) for y in (1870, 1890, 1960) for _ in range(5)]
    searches = spark.createDataFrame(asked, "ref_latitude double, ref_longitude double, radius_deg double, first_year int")
    searches = searches.withColumn("valid", F.lit(True))

    def measured(requests):
        pairs = spatial.box_pairs(requests, stations, SEARCH).where(F.col("min_first_year") <= F.col("first_year"))
        return spatial.with_distance(pairs)

    def nearest(pairs):
        return {tuple(r) for r in spatial.rank_candidates(pairs, SEARCH, 50).select(*SEARCH, "rank", "station_id").collect()}

    whole, near = measured(searches), measured(spatial.nearest_reach(searches, stations, 50))
    assert nearest(near) == nearest(whole)
    assert near.count() < whole.count() / 2


def test_pairs_of_one_popular_point_are_spread(spark, stations):
    point = {"ref_latitude": 62.0, "ref_longitude": 10.0, "radius_deg": 3.0}
    requests = spark.range(400).select(F.col("id").alias("request_id"), *[F.lit(v).alias(k) for k, v in point.items()], F.lit(True).alias("valid"))
    pairs = spatial.box_pairs(requests, stations, ["request_id"], 16)
    sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 * stations.where("abs(latitude - 62) < 3 and abs(longitude - 10) < 3").count()
    assert max(sizes) < sum(sizes) / 4


def test_searches_of_one_area_are_spread_and_meet_no_later_stations(spark, stations):
    searches = spark.range(400).select(
        (62 + F.col("id") / 1e6).alias("ref_latitude"), F.lit(10.0).alias("ref_longitude"), F.lit(3.0).alias("radius_deg"),
        F.lit(1909).alias("first_year"), F.lit(True).alias("valid"),
    )
    inside = stations.where("abs(latitude - 62) < 2.9 and abs(longitude - 10) < 3 and min_first_year <= 1909").count()
    pairs = spatial.box_pairs(searches, stations, SEARCH)
    assert pairs.where("min_first_year > first_year").isEmpty()
    sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) >= 400 * inside
    assert max(sizes) < sum(sizes) / 4
