"""Choosing each request's station: verdicts for candidates, the winner, and its audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstation.io import shuffle_partitions
from nearstation.operators.cleaning import SERIES_COLUMNS, is_complete
from nearstation.operators.quality import judge_stations
from nearstation.operators.spatial import CANDIDATE_COLUMNS
from nearstation.policy import VERDICT_KEYS

FLAG_COLUMNS = ["recent_ok", "trend_ok", "baseline_ok"]
INFORMATION_COLUMNS = [
    "name", "station_id", "earliest_year", "latest_year", "n_years",
    "latitude", "longitude", "ref_latitude", "ref_longitude", "miles_from_ref",
]


def judge_candidates(candidates: DataFrame, requests: DataFrame, profile: DataFrame, key: list[str],
                     semantics: str, as_of_year: int, trend_window: int = 30) -> DataFrame:
    """Candidates with their station's verdict under the request's own thresholds.

    Each distinct (station, thresholds) pair is judged once. ``has_data``
    is false for a station without current records; its flags are null.

    Verdicts repeat the same thresholds and so compress to a small part of their
    size in memory. They are merged, as a broadcast would hold them all at once.
    """
    if set(VERDICT_KEYS) <= set(key):
        cand = candidates
    else:
        cand = candidates.join(requests.select(*key, *VERDICT_KEYS), key)
    verdicts = judge_stations(profile, cand, semantics, as_of_year, trend_window)
    judged = cand.join(verdicts.hint("merge"), ["station_id", *VERDICT_KEYS], "left")
    return judged.withColumn("has_data", F.col("qualifies").isNotNull())


def first_qualifying(judged: DataFrame, key: list[str]) -> DataFrame:
    """Per request, the least-ranked candidate that qualifies; requests without one are absent."""
    carried = [c for c in [*CANDIDATE_COLUMNS, "min_days", "earliest_year", "latest_year", "n_years"] if c not in key]
    best = judged.where(F.col("qualifies")).groupBy(*key).agg(F.min(F.struct(*carried)).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{c}").alias(c) for c in carried])


def find_missing_stations(candidates: DataFrame, current: DataFrame, key: list[str]) -> DataFrame:
    """Candidate rows whose station has no current daily records."""
    observed = current.select("station_id").distinct()
    return candidates.join(observed, "station_id", "left_anti").select(*key, "rank", "station_id")


def search_summary(requests: DataFrame, eligible: DataFrame, winners: DataFrame, key: list[str],
                   max_candidates: int = 50) -> DataFrame:
    """Eligible stations, candidates, stations checked and the outcome of every request.

    ``eligible`` has ``n_eligible``, the stations a request could choose
    from; the nearest ``max_candidates`` of them are its candidates.
    """
    won = winners.select(*key, F.col("rank").cast("long").alias("_win_rank"))
    zero = F.lit(0).cast("long")
    out = requests.select(*key).join(eligible.select(*key, "n_eligible"), key, "left").join(won, key, "left")
    n_cand = F.least(F.coalesce(F.col("n_eligible"), zero), F.lit(max_candidates).cast("long"))
    return out.select(
        *key,
        F.coalesce(F.col("n_eligible"), zero).alias("n_eligible"),
        n_cand.alias("n_candidates"),
        F.coalesce(F.col("_win_rank"), n_cand).alias("n_checked"),
        F.when(n_cand == 0, F.lit("no_candidates"))
        .when(F.col("_win_rank").isNotNull(), F.lit("found"))
        .otherwise(F.lit("none_qualified")).alias("outcome"),
    )


def candidate_audit(judged: DataFrame, winners: DataFrame, key: list[str]) -> DataFrame:
    """Every candidate checked, up to and including the winner, with status and gate flags."""
    won = winners.select(*key, F.col("rank").alias("_win_rank"))
    out = judged.join(won, key, "left").where(F.col("_win_rank").isNull() | (F.col("rank") <= F.col("_win_rank")))
    status = (
        F.when(F.col("rank") == F.col("_win_rank"), F.lit("accepted"))
        .when(~F.col("has_data"), F.lit("no_data"))
        .otherwise(F.lit("rejected"))
    )
    return out.select(*key, "rank", "station_id", "miles_from_ref", status.alias("status"), *FLAG_COLUMNS)


def station_information(requests: DataFrame, winners: DataFrame, key: list[str]) -> DataFrame:
    """The selection record of every request; station fields are null when nothing qualifies."""
    w = winners.select(*key, "name", "station_id", "earliest_year", "latest_year", "n_years",
                       "latitude", "longitude", "miles_from_ref")
    return requests.select(*key, "ref_latitude", "ref_longitude").join(w, key, "left").select(*key, *INFORMATION_COLUMNS)


# Requests listed in one row while a station's series is handed out.
REQUESTS_PER_LIST = 1024


def selected_series(winners: DataFrame, series: DataFrame, profile: DataFrame, key: list[str],
                    semantics: str) -> DataFrame:
    """The clean daily series of each request's winner, kept years under the request's ``min_days``.

    The output of one station is (its requests) x (its days) and far larger than
    both inputs. The requests of a station are therefore listed in a few rows,
    which meet each of its days once and are unfolded last, so no series is
    copied or shuffled per request. The work is dealt out by station and year,
    which splits a popular station too. Partition counts are set explicitly
    because the inputs are small while the output is large.
    """
    partitions = shuffle_partitions(winners.sparkSession)
    pair, by_year = ["station_id", "min_days"], ["station_id", "year"]
    chosen = winners.select(*dict.fromkeys([*key, *pair]))
    lists = chosen.groupBy(*pair).agg(F.ceil(F.count(F.lit(1)) / REQUESTS_PER_LIST).alias("_lists"))
    listed = (
        chosen.join(lists, pair).groupBy(*pair, F.pmod(F.xxhash64(*key), F.col("_lists")).alias("_list"))
        .agg(F.collect_list(F.struct(*key)).alias("_requests"))
    )
    kept = (
        profile.join(listed, "station_id")
        .where(is_complete(F.col("min_days"), semantics) | F.col("is_latest"))
        .select(*by_year, "_requests")
    )
    days = series.repartition(partitions, *by_year).join(kept.repartition(partitions, *by_year), by_year)
    return days.select(F.explode("_requests").alias("_request"), *SERIES_COLUMNS).select("_request.*", *SERIES_COLUMNS)
