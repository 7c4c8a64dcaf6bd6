"""Station quality gates: record summary, recent, trend and baseline checks.

A verdict depends only on a station's own kept years and the thresholds,
never on a search point, so each (station, thresholds) pair is judged once
however many searches need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearstation.operators.cleaning import is_complete
from nearstation.policy import AS_CODED, VERDICT_KEYS, QualityPolicy

VERDICT_COLUMNS = [
    "earliest_year", "latest_year", "n_years", "n_trend_years", "n_base_years",
    "recent_ok", "trend_ok", "baseline_ok", "qualifies",
]


def _judge(kept: DataFrame, group_cols: list[str], semantics: str, as_of_year: int, trend_window: int) -> DataFrame:
    """Aggregate kept years (with threshold columns) into counts and gate flags."""
    year = F.col("year")
    y = F.lit(as_of_year)
    t, r = F.col("trend_years"), F.col("recent_years")
    in_base = year.between(F.col("first_year"), F.col("last_base_year"))
    if semantics == AS_CODED:
        aggs = [F.count_if(year >= y - t).alias("n_trend_years")]
    else:
        aggs = [
            F.count_if(year.between(y - F.lit(trend_window), y - 1)).alias("n_trend_years"),
            F.count_if(year.between(y - r, y - 1)).alias("_n_recent"),
        ]
    judged = kept.groupBy(*group_cols).agg(
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.count_if(in_base).alias("n_base_years"),
        *aggs,
    )
    if semantics == AS_CODED:
        recent_ok: Column = F.col("n_years") > r
        trend_ok: Column = F.col("n_trend_years") > t
        baseline_ok: Column = F.col("n_base_years") > F.col("base_years")
    else:
        recent_ok = F.col("_n_recent") >= F.greatest(r, F.lit(0))
        trend_ok = F.col("n_trend_years") >= t
        baseline_ok = F.col("n_base_years") >= F.col("base_years")
    return (
        judged.withColumns({"recent_ok": recent_ok, "trend_ok": trend_ok, "baseline_ok": baseline_ok})
        .withColumn("qualifies", F.col("recent_ok") & F.col("trend_ok") & F.col("baseline_ok"))
        .select(*group_cols, *VERDICT_COLUMNS)
    )


def policy_columns(policy: QualityPolicy) -> dict[str, Column]:
    """The verdict thresholds of one policy as literal columns."""
    th = policy.thresholds()
    return {k: F.lit(th[k]).cast("int") for k in VERDICT_KEYS}


def station_verdict(profile: DataFrame, policy: QualityPolicy, as_of_year: int) -> DataFrame:
    """Every station with records judged against all three gates under one policy."""
    with_policy = profile.withColumns(policy_columns(policy))
    kept = with_policy.where(is_complete(F.col("min_days"), policy.semantics) | F.col("is_latest"))
    judged = _judge(kept, ["station_id", *VERDICT_KEYS], policy.semantics, as_of_year, policy.trend_window)
    return judged.select("station_id", *VERDICT_COLUMNS)


def judge_stations(profile: DataFrame, station_thresholds: DataFrame, semantics: str, as_of_year: int,
                   trend_window: int = 30) -> DataFrame:
    """Verdicts for distinct (station_id, thresholds) pairs; stations without records are absent."""
    keys = ["station_id", *VERDICT_KEYS]
    pairs = station_thresholds.select(*keys).distinct()
    joined = pairs.hint("merge").join(profile, "station_id")
    kept = joined.where(is_complete(F.col("min_days"), semantics) | F.col("is_latest"))
    return _judge(kept, keys, semantics, as_of_year, trend_window)


def record_summary(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("station_id", "earliest_year", "latest_year", "n_years")


def gate_recent(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("station_id", "n_years", "recent_ok")


def gate_trend(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("station_id", "n_trend_years", "trend_ok")


def gate_baseline(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("station_id", "n_base_years", "baseline_ok")


def gate_failure_breakdown(verdicts: DataFrame) -> DataFrame:
    """Stations counted by which gates they pass."""
    return verdicts.groupBy("recent_ok", "trend_ok", "baseline_ok").agg(F.count(F.lit(1)).alias("n_stations"))
