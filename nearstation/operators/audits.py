"""Data-quality reports over the metadata, the catalog and the delivery log."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstation.functions.dates import strict_date, utc_date
from nearstation.sources.deliveries import KEY_COLUMNS, ORDER_COLUMNS, VALUE_COLUMNS

STATION_FIELDS = ["latitude", "longitude", "elevation", "name", "other1", "other2"]


def country_of(station_id) -> F.Column:
    """The two-letter country code that leads a station id."""
    return F.substring(station_id, 1, 2)


def orphan_observations(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations with current daily records but no metadata line."""
    known = stations.where(F.col("station_id").isNotNull()).select("station_id").distinct()
    return (
        current.join(known, "station_id", "left_anti")
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_days"), F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"))
    )


def coordinate_mismatch_audit(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Inventory lines of known stations whose coordinates match none of that station's lines."""
    ids = stations.where(F.col("station_id").isNotNull()).select("station_id").distinct()
    located = stations.select("station_id", "latitude", "longitude").distinct()
    lost = (
        inventory.join(ids, "station_id", "left_semi")
        .join(located, ["station_id", "latitude", "longitude"], "left_anti")
    )
    return lost.groupBy("station_id", F.col("latitude").alias("inv_latitude"), F.col("longitude").alias("inv_longitude")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("element").alias("n_elements")
    )


def duplicate_station_lines(stations: DataFrame) -> DataFrame:
    """Station ids on two or more metadata lines, with the number of distinct versions.

    Versions are compared as one struct, so nulls count as equal.
    """
    return (
        stations.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct(F.struct(*STATION_FIELDS)).alias("n_versions"))
        .where(F.col("n_lines") >= 2)
    )


def inventory_vs_observed(catalog: DataFrame, current: DataFrame) -> DataFrame:
    """Catalog TMAX years against the years the current records hold a valid TMAX."""
    claimed = catalog.groupBy("station_id").agg(
        F.min("first_year").alias("catalog_first_year"), F.max("last_year").alias("catalog_last_year")
    )
    valid_tmax = F.col("tmax").isNotNull() & (F.col("tmax") != -9999)
    observed = current.groupBy("station_id").agg(
        F.min(F.when(valid_tmax, F.year("obs_date"))).alias("observed_first_year"),
        F.max(F.when(valid_tmax, F.year("obs_date"))).alias("observed_last_year"),
    )
    return claimed.join(observed, "station_id")


def distinct_deliveries(daily_rows: DataFrame) -> DataFrame:
    """The delivery log without replayed copies: rows equal in (batch_id, line_no) are copies."""
    return daily_rows.dropDuplicates(["batch_id", "line_no"])


def late_rows_report(daily_rows: DataFrame, since: datetime.date = datetime.date(2026, 1, 1),
                     lag_days: int = 7) -> DataFrame:
    """Per station, how late deliveries of recent days arrived, in days after the day.

    Older days are left out before copies are removed. Dates written
    YYYY-MM-DD sort as text, so the scan can skip whole blocks of them.
    """
    obs = strict_date(F.col("obs_date"))
    recent = daily_rows.where((F.col("obs_date") >= since.isoformat()) & obs.isNotNull())
    recent = distinct_deliveries(recent).select("station_id", obs.alias("d"), "loaded_at")
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col("d"))
    return recent.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if(lag > lag_days).alias("n_late"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def delivery_revisions(daily_rows: DataFrame) -> DataFrame:
    """Station-days whose delivered values changed, with the first and the final TMAX.

    Both aggregates reduce the rows before they are shuffled: first copies, then the deliveries
    of a day to its distinct versions. A day that is delivered over and over is spread over many tasks.
    """
    rows = daily_rows.where(strict_date(F.col("obs_date")).isNotNull()).select(*KEY_COLUMNS, *ORDER_COLUMNS, *VALUE_COLUMNS)
    order = F.struct(*ORDER_COLUMNS, "tmax")
    out = rows.dropDuplicates([*KEY_COLUMNS, "batch_id", "line_no"]).groupBy(*KEY_COLUMNS).agg(
        F.size(F.collect_set(F.struct(*VALUE_COLUMNS))).cast("long").alias("n_versions"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    return out.where(F.col("n_versions") >= 2).select(
        "station_id", F.col("obs_date").cast("date").alias("obs_date"), "n_versions", "n_deliveries",
        F.col("_first.loaded_at").alias("first_loaded_at"), F.col("_last.loaded_at").alias("last_loaded_at"),
        F.col("_first.tmax").alias("first_tmax"), F.col("_last.tmax").alias("final_tmax"),
    )


def replayed_batches(daily_rows: DataFrame) -> DataFrame:
    """Batches holding at least one row delivered two or more times, identical in every column."""
    copies = daily_rows.groupBy(*daily_rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_batch = copies.groupBy("batch_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("loaded_at").alias("loaded_at"),
        F.max("_n").alias("_most"),
    )
    return per_batch.where(F.col("_most") >= 2).select("batch_id", F.col("n_rows").cast("long"), "n_distinct", "loaded_at")


def approx_record_length_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country, estimated 10th, 50th and 90th percentiles of kept record length.

    ``percentile_approx`` keeps a bounded summary per group, so no group is
    ever collected whole; its rank error is at most ``1 / accuracy`` of the
    group size.
    """
    q = F.percentile_approx("n_years", [0.1, 0.5, 0.9], accuracy)
    out = summary.groupBy(country_of(F.col("station_id")).alias("country")).agg(
        F.count(F.lit(1)).alias("n_stations"), q.alias("_q")
    )
    return out.select("country", "n_stations", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["q10", "q50", "q90"])])


def approx_station_days_by_country(daily_rows: DataFrame, log2_size: int = 16) -> DataFrame:
    """Per country and year, an estimate of distinct station-days delivered.

    A HyperLogLog sketch per group replaces exact deduplication of the raw
    log. A sketch grows with its group up to ``2 ** log2_size`` bytes; 16
    puts 2% beyond four standard errors.
    """
    d = strict_date(F.col("obs_date"))
    rows = daily_rows.select("station_id", d.alias("d")).where(F.col("d").isNotNull())
    return rows.groupBy(country_of(F.col("station_id")).alias("country"), F.year("d").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("station_id", "d"), log2_size)).cast("double").alias("est_station_days")
    )
