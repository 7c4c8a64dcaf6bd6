"""Jobs over the delivered daily records and the raw station files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearstation.io import new_run_dir, write_parquet
from nearstation.jobs.common import Inputs
from nearstation.operators import audits, cleaning, quality
from nearstation.plans import daily
from nearstation.policy import DOCUMENTED, QualityPolicy, current_year
from nearstation.sources import deliveries
from nearstation.sources.station_files import scan_daily as parse_station_files

DEFAULT = QualityPolicy()


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.daily_series(Inputs(spark, tables_dir).current_by_year())


def merge_daily_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert all delivered rows with a valid date into the current table and read it.

    The table is kept in ``out_dir``, or in a new folder. Running the job
    again on the same folder, also after a failure, replaces its own rows.
    """
    rows = Inputs(spark, tables_dir).table("daily_rows")
    table = deliveries.CurrentDailyTable(spark, out_dir or new_run_dir(spark, "current_daily"))
    table.upsert(rows, epoch=0)
    return table.read()


def validate_daily_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every delivered row once, and write the reasons of those that fail to ``quarantine``.

    The rows themselves go to ``rows``, in one folder for each kind of fault; those that pass
    lie unchanged in ``rows/faults=none``. Both tables are put in ``out_dir``, or in a new
    folder; the quarantine is returned.
    """
    inp = Inputs(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "validated_rows")
    flagged = deliveries.with_faults(inp.table("daily_rows"), inp.stations())
    flagged = write_parquet(flagged, f"{out}/rows", partition_by=["faults"])
    return write_parquet(deliveries.quarantine(flagged), f"{out}/quarantine")


def null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current daily temperatures in tenths, with the -9999 marker turned into missing values."""
    return cleaning.null_sentinels(Inputs(spark, tables_dir).current())


def derive_tmid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current daily rows with the midpoint of TMAX and TMIN added."""
    return cleaning.derive_tmid(cleaning.null_sentinels(Inputs(spark, tables_dir).current()))


def convert_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current daily TMAX, TMIN and TMID converted to degrees Fahrenheit."""
    current = Inputs(spark, tables_dir).current()
    return cleaning.convert_units(cleaning.derive_tmid(cleaning.null_sentinels(current)))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-column daily series: year, month, day, day of year and the three temperatures."""
    return _series(spark, tables_dir)


def monthly_valid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and valid readings per station, year and month."""
    return cleaning.monthly_valid_counts(_series(spark, tables_dir))


def yearly_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each station-year is complete under the coded rule."""
    return cleaning.yearly_completeness(Inputs(spark, tables_dir).profile(), DEFAULT.min_days)


def yearly_completeness_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each station-year is complete under the documented rule."""
    profile = Inputs(spark, tables_dir).profile(DOCUMENTED)
    return cleaning.yearly_completeness(profile, DEFAULT.min_days, DOCUMENTED)


def kept_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The years each station keeps: complete years plus its latest year."""
    return cleaning.kept_years(Inputs(spark, tables_dir).profile(), DEFAULT.min_days)


def filter_complete_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily series restricted to each station's kept years."""
    series = write_parquet(_series(spark, tables_dir), new_run_dir(spark, "filter_complete_years"))
    monthly = cleaning.monthly_valid_counts(series)
    kept = cleaning.kept_years(cleaning.station_year_profile(monthly), DEFAULT.min_days)
    return cleaning.filter_complete_years(series, kept)


def dropped_years_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each dropped station-year was dropped: missing months or short months."""
    monthly = write_parquet(cleaning.monthly_valid_counts(_series(spark, tables_dir)), new_run_dir(spark, "dropped_years_audit"))
    return cleaning.dropped_years_audit(monthly, cleaning.station_year_profile(monthly), DEFAULT.min_days)


def clean_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean series partitioned by station and return it read back."""
    rows = Inputs(spark, tables_dir).table("daily_rows")
    return daily.write_clean_daily(rows, new_run_dir(spark, "clean_daily"), DEFAULT.min_days)


def scan_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows parsed from the raw per-station CSV files, bound by each file's header."""
    return parse_station_files(Inputs(spark, tables_dir).table("station_files"))


def clean_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean °F series of the raw station files, incomplete years dropped, and return it."""
    files = Inputs(spark, tables_dir).table("station_files")
    return daily.write_clean_station_files(files, new_run_dir(spark, "clean_station_files"), DEFAULT.min_days)


def station_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station with current records judged against the three coded gates."""
    return quality.station_verdict(Inputs(spark, tables_dir).profile(), DEFAULT, current_year())


def station_verdict_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station judged against the three gates as documented."""
    policy = DEFAULT.with_(semantics=DOCUMENTED)
    return quality.station_verdict(Inputs(spark, tables_dir).profile(DOCUMENTED), policy, current_year())


def record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest, latest and number of kept years per station."""
    return quality.record_summary(station_verdict(spark, tables_dir))


def gate_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coded recent-record gate per station."""
    return quality.gate_recent(station_verdict(spark, tables_dir))


def gate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coded trend gate per station."""
    return quality.gate_trend(station_verdict(spark, tables_dir))


def gate_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coded baseline gate per station."""
    return quality.gate_baseline(station_verdict(spark, tables_dir))


def gate_failure_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations counted by which of the three gates they pass."""
    return quality.gate_failure_breakdown(station_verdict(spark, tables_dir))


def orphan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with current daily records but no metadata line, which no search can reach."""
    inp = Inputs(spark, tables_dir)
    return audits.orphan_observations(inp.current(), inp.stations())


def inventory_vs_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog TMAX years against the years the daily records hold a valid TMAX."""
    inp = Inputs(spark, tables_dir)
    return audits.inventory_vs_observed(inp.catalog(), inp.current())


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, how late recent daily records arrived after the day they describe."""
    return audits.late_rows_report(Inputs(spark, tables_dir).table("daily_rows"))


def delivery_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days whose delivered values changed, with the first and the final TMAX."""
    return audits.delivery_revisions(Inputs(spark, tables_dir).table("daily_rows"))


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery batches that arrived more than once."""
    return audits.replayed_batches(Inputs(spark, tables_dir).table("daily_rows"))


def approx_record_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 10th, 50th and 90th percentiles of kept record length per country."""
    return audits.approx_record_length_quantiles(record_summary(spark, tables_dir))


def approx_station_days_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct station-days delivered per country and year."""
    return audits.approx_station_days_by_country(Inputs(spark, tables_dir).table("daily_rows"))
