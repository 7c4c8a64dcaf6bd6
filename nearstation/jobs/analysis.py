"""Jobs that analyse station records: anomalies, trends, almanacs, gaps and the reach of searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearstation.io import new_run_dir, write_parquet
from nearstation.jobs.common import Inputs
from nearstation.operators import analysis, cleaning, neighbours, quality, spatial, weather
from nearstation.plans import search, variants
from nearstation.policy import QualityPolicy, current_year
from nearstation.sources.deliveries import current_records_by_year

DEFAULT = QualityPolicy()


def _monthly(inp: Inputs, label: str) -> DataFrame:
    """The stored monthly sums of all stations, which every analysis here starts from."""
    return write_parquet(analysis.monthly_sums(cleaning.daily_series(inp.current_by_year())), f"{new_run_dir(inp.spark, label)}/monthly")


def station_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's runs of missing days and missing months, which explain its short months."""
    current = Inputs(spark, tables_dir).current().select("station_id", "obs_date", "tmax")
    return analysis.station_series_gaps(write_parquet(current, new_run_dir(spark, "station_series_gaps")), DEFAULT.min_days)


def annual_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's yearly means and their departure from its baseline mean."""
    series = cleaning.daily_series(Inputs(spark, tables_dir).current_by_year())
    return analysis.annual_anomalies(analysis.yearly_means(analysis.monthly_sums(series)), DEFAULT.min_days,
                                     DEFAULT.first_year, DEFAULT.last_base_year)


def location_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How temperature has changed near each request, by the record of its chosen station."""
    inp, y = Inputs(spark, tables_dir), current_year()
    requests = spatial.build_requests(inp.table("search_requests"))
    yearly = write_parquet(analysis.yearly_means(_monthly(inp, "location_trends")), f"{new_run_dir(spark, 'location_trends')}/yearly")
    plan = search.plan_search(requests, inp.catalog(), yearly, as_of_year=y)
    return analysis.location_trends(requests, plan.winners, yearly, y)


def gridded_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly anomalies of all stations with an adequate baseline, averaged over 5-degree cells."""
    inp = Inputs(spark, tables_dir)
    monthly = _monthly(inp, "gridded_anomalies")
    yearly = analysis.yearly_means(monthly)
    stations = quality.station_verdict(yearly, DEFAULT, current_year()).where("baseline_ok")
    return analysis.gridded_anomalies(monthly, yearly, stations, inp.catalog(), min_days=DEFAULT.min_days,
                                      first_year=DEFAULT.first_year, last_base_year=DEFAULT.last_base_year)


def station_almanac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's mean and record temperatures for each calendar day."""
    current = write_parquet(Inputs(spark, tables_dir).current_by_year(), new_run_dir(spark, "station_almanac"))
    return analysis.station_almanac(cleaning.clean_series(cleaning.daily_series(current), DEFAULT.min_days))


def search_radius_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stations radii of 0.5 to 6 degrees would offer each request."""
    inp = Inputs(spark, tables_dir)
    return variants.search_radius_report(inp.table("search_requests"), inp.catalog(), as_of_year=current_year())


def heat_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's runs of three or more days unusually hot for the time of year."""
    run_dir = new_run_dir(spark, "heat_waves")
    series = write_parquet(cleaning.daily_series(Inputs(spark, tables_dir).current_by_year()), f"{run_dir}/series")
    profile = write_parquet(cleaning.station_year_profile(cleaning.monthly_valid_counts(series)), f"{run_dir}/profile")
    stations = quality.station_verdict(profile, DEFAULT, current_year()).where("baseline_ok")
    clean = cleaning.filter_complete_years(series, cleaning.kept_years(profile, DEFAULT.min_days))
    return weather.heat_waves(clean, stations, first_year=DEFAULT.first_year, last_base_year=DEFAULT.last_base_year)


def suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily highs and lows that are flagged, crossed, stuck or far from what is usual."""
    rows = Inputs(spark, tables_dir).table("daily_rows")
    return weather.suspect_readings(current_records_by_year(rows, ("tmax", "tmin", "tmax_attributes", "tmin_attributes")))


def year_so_far(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How warm each station's latest year has been so far, against the same part of its earlier years."""
    series = write_parquet(cleaning.daily_series(Inputs(spark, tables_dir).current_by_year()), new_run_dir(spark, "year_so_far"))
    return weather.year_so_far(cleaning.clean_series(series, DEFAULT.min_days))


def fill_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's daily temperatures without gaps, with missing days estimated from its neighbours."""
    inp, run_dir = Inputs(spark, tables_dir), new_run_dir(spark, "fill_missing_days")
    daily = inp.current().transform(cleaning.null_sentinels).transform(cleaning.derive_tmid).transform(cleaning.convert_units)
    months = write_parquet(neighbours.monthly_readings(daily), f"{run_dir}/months")
    missing = write_parquet(neighbours.missing_days(months), f"{run_dir}/missing")
    return neighbours.fill_missing_days(months, missing, neighbours.neighbour_pairs(inp.catalog()), DEFAULT.min_days)


def station_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each station's yearly temperatures jumped against those of a neighbour."""
    inp = Inputs(spark, tables_dir)
    yearly = analysis.yearly_means(_monthly(inp, "station_shifts")).where(cleaning.is_complete(DEFAULT.min_days))
    yearly = write_parquet(yearly.select("station_id", "year", "mean_tmid"), f"{new_run_dir(spark, 'station_shifts')}/yearly")
    return neighbours.station_shifts(yearly, neighbours.neighbour_pairs(neighbours.with_common_years(inp.catalog(), yearly)))
