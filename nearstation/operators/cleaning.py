"""Daily series cleaning: missing markers, midpoint, units, calendar parts, complete years.

The year rules are evaluated once per station-year on a small profile table
(``station_year_profile``) that does not depend on ``min_days``; any number
of ``min_days`` values can then be applied to it by a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearstation.functions.temperature import clear_sentinel, midpoint, tenths_c_to_f
from nearstation.policy import AS_CODED, DOCUMENTED

SERIES_COLUMNS = ["station_id", "year", "month", "day", "doy", "tmax", "tmin", "tmid"]
TEMPERATURES = ["tmax", "tmin", "tmid"]


def null_sentinels(current: DataFrame) -> DataFrame:
    """``tmax``/``tmin`` as doubles in tenths, with ``-9999`` and null as null; no row dropped.

    A ``year`` column already present is carried along unchanged.
    """
    carried = ["year"] if "year" in current.columns else []
    return current.select(
        "station_id", "obs_date", *carried,
        clear_sentinel(F.col("tmax")).alias("tmax"),
        clear_sentinel(F.col("tmin")).alias("tmin"),
    )


def derive_tmid(df: DataFrame) -> DataFrame:
    """Add the daily midpoint ``tmid`` in tenths; any supplied average is ignored."""
    return df.withColumn("tmid", midpoint(F.col("tmax"), F.col("tmin")))


def convert_units(df: DataFrame) -> DataFrame:
    """All three temperatures from tenths of a degree Celsius to degrees Fahrenheit."""
    return df.withColumns({c: tenths_c_to_f(F.col(c)) for c in TEMPERATURES})


def calendar_parts(df: DataFrame) -> DataFrame:
    """Replace ``obs_date`` by year, month, day of month and day of year.

    An existing ``year`` column is kept as it is, so a distribution by
    (station_id, year) set up upstream still holds for later groupings.
    """
    d = F.col("obs_date")
    return df.select(
        "station_id",
        F.col("year") if "year" in df.columns else F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.dayofyear(d).alias("doy"),
        *TEMPERATURES,
    )


def daily_series(daily: DataFrame) -> DataFrame:
    """Raw daily rows (``station_id, obs_date, tmax, tmin``) to the seven-column °F series."""
    return daily.transform(null_sentinels).transform(derive_tmid).transform(convert_units).transform(calendar_parts)


def _fully_observed(prefix: str = "") -> Column:
    return F.col(f"{prefix}tmax").isNotNull() & F.col(f"{prefix}tmin").isNotNull() & F.col(f"{prefix}tmid").isNotNull()


def monthly_valid_counts(series: DataFrame, with_valid_days: bool = False) -> DataFrame:
    """Rows and valid TMAX, TMIN, TMID readings per station, year and month.

    With ``with_valid_days`` it also counts ``n_valid_days``, the distinct
    days on which all three temperatures are present.
    """
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("tmax").alias("n_tmax"),
        F.count("tmin").alias("n_tmin"),
        F.count("tmid").alias("n_tmid"),
    ]
    if with_valid_days:
        aggs.append(F.count_distinct(F.when(_fully_observed(), F.col("day"))).alias("n_valid_days"))
    return series.groupBy("station_id", "year", "month").agg(*aggs)


def station_year_profile(monthly: DataFrame) -> DataFrame:
    """Per station-year: months present, least valid TMAX days, and whether it is the latest year.

    ``min_valid_days`` is present when ``monthly`` carries ``n_valid_days``.
    A station has at most a few hundred years, so the per-station window
    that marks the latest year stays small.
    """
    aggs = [F.count(F.lit(1)).alias("n_months"), F.min("n_tmax").alias("min_tmax_days")]
    if "n_valid_days" in monthly.columns:
        aggs.append(F.min("n_valid_days").alias("min_valid_days"))
    yearly = monthly.groupBy("station_id", "year").agg(*aggs)
    latest = F.max("year").over(Window.partitionBy("station_id"))
    return yearly.withColumn("is_latest", F.col("year") == latest)


def is_complete(min_days: Column | int, semantics: str = AS_CODED) -> Column:
    """Completeness of a profile row: twelve months, each with enough valid days."""
    measure = "min_tmax_days" if semantics == AS_CODED else "min_valid_days"
    threshold = min_days if isinstance(min_days, Column) else F.lit(min_days)
    return (F.col("n_months") == 12) & (F.col(measure) >= threshold)


def yearly_completeness(profile: DataFrame, min_days: int = 15, semantics: str = AS_CODED) -> DataFrame:
    """Whether each station-year is complete under the chosen rule."""
    measure = "min_tmax_days" if semantics == AS_CODED else "min_valid_days"
    return profile.select("station_id", "year", "n_months", measure, is_complete(min_days, semantics).alias("complete"))


def kept_years(profile: DataFrame, min_days: int = 15, semantics: str = AS_CODED) -> DataFrame:
    """Complete years plus each station's latest year, however incomplete."""
    complete = is_complete(min_days, semantics)
    return profile.where(complete | F.col("is_latest")).select(
        "station_id", "year", complete.alias("complete"), "is_latest"
    )


def filter_complete_years(series: DataFrame, kept: DataFrame) -> DataFrame:
    """The series rows whose (station_id, year) is kept, unchanged."""
    return series.join(kept.select("station_id", "year"), ["station_id", "year"], "left_semi").select(*SERIES_COLUMNS)


def clean_series(series: DataFrame, min_days: int = 15, semantics: str = AS_CODED) -> DataFrame:
    """Kept-year rows of a daily series, with the year rules computed from the series itself."""
    monthly = monthly_valid_counts(series, with_valid_days=semantics == DOCUMENTED)
    return filter_complete_years(series, kept_years(station_year_profile(monthly), min_days, semantics))


def dropped_years_audit(monthly: DataFrame, profile: DataFrame, min_days: int = 15) -> DataFrame:
    """Why each dropped station-year was dropped, under the coded rule.

    A year with fewer than twelve months gives one ``missing_months`` row;
    otherwise each month short of ``min_days`` valid TMAX days gives a
    ``short_month`` row. A station's latest year is never dropped.
    """
    dropped = profile.where(~is_complete(min_days) & ~F.col("is_latest"))
    missing = dropped.where(F.col("n_months") < 12).select(
        "station_id", "year", F.lit("missing_months").alias("reason"),
        F.lit(None).cast("int").alias("month"), F.col("n_months").alias("count"),
    )
    short = (
        monthly.where(F.col("n_tmax") < min_days)
        .join(dropped.where(F.col("n_months") == 12).select("station_id", "year"), ["station_id", "year"], "left_semi")
        .select("station_id", "year", F.lit("short_month").alias("reason"), "month", F.col("n_tmax").alias("count"))
    )
    return missing.unionByName(short)
