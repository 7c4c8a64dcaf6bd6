"""Jobs of the nearest-station search."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from nearstation.io import new_run_dir, write_parquet
from nearstation.jobs.common import Inputs
from nearstation.operators import selection, spatial
from nearstation.operators.catalog import searchable_stations
from nearstation.operators.cleaning import daily_series
from nearstation.plans import search, variants
from nearstation.policy import DOCUMENTED, QualityPolicy, current_year
from nearstation.sources.deliveries import current_records_by_year, dated_rows

KEY = ["request_id"]


def _requests(inp: Inputs) -> DataFrame:
    return spatial.build_requests(inp.table("search_requests"))


def _plan(spark: SparkSession, tables_dir: str, semantics: str = "as_coded") -> search.SearchPlan:
    inp = Inputs(spark, tables_dir)
    return search.plan_search(_requests(inp), inp.catalog(), inp.profile(semantics), semantics=semantics,
                              as_of_year=current_year())


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search request with its thresholds resolved and its validity marked."""
    return _requests(Inputs(spark, tables_dir))


def filter_bounding_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests paired with distinct catalog stations strictly inside their box."""
    inp = Inputs(spark, tables_dir)
    stations = inp.catalog().select("station_id", "name", "latitude", "longitude").distinct()
    pairs = spatial.box_pairs(_requests(inp), stations, KEY)
    return pairs.select("request_id", "station_id", "name", "latitude", "longitude")


def join_points_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests paired with the eligible catalog stations in their box."""
    inp = Inputs(spark, tables_dir)
    stations = searchable_stations(inp.catalog(), current_year())
    pairs = spatial.box_pairs(_requests(inp), stations, KEY)
    return pairs.select("request_id", "station_id", "name", "latitude", "longitude")


def pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle miles for every eligible request-station pair."""
    inp = Inputs(spark, tables_dir)
    stations = searchable_stations(inp.catalog(), current_year())
    return search.eligible_pairs(_requests(inp), stations, KEY)


def nearest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's 50 nearest eligible stations, ranked before any quality check."""
    return _plan(spark, tables_dir).candidates.select(*KEY, *spatial.CANDIDATE_COLUMNS)


def closest_with_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's candidate list led by its reference-point row."""
    plan = _plan(spark, tables_dir)
    ranked = write_parquet(plan.ranked.select(*search.SEARCH_COLUMNS, *spatial.CANDIDATE_COLUMNS), new_run_dir(spark, "closest_with_reference"))
    return replace(plan, ranked=ranked).reference_lists()


def first_qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's nearest candidate that passes all gates under its own thresholds."""
    return _plan(spark, tables_dir).winners.select(*KEY, *spatial.CANDIDATE_COLUMNS)


def find_missing_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates whose station has no current daily records."""
    inp = Inputs(spark, tables_dir)
    plan = search.plan_search(_requests(inp), inp.catalog(), inp.profile(), as_of_year=current_year())
    return selection.find_missing_stations(plan.candidates, dated_rows(inp.table("daily_rows")), KEY)


def search_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible stations, candidates, stations checked and the outcome of every request."""
    return _plan(spark, tables_dir).summary()


def candidate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate checked up to the winner, with its status and gate flags."""
    return _plan(spark, tables_dir).stored(new_run_dir(spark, "candidate_audit")).audit()


def station_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selection record of every request: chosen station, record span and distance."""
    return _plan(spark, tables_dir).information()


def selected_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean daily series of each request's chosen station, tagged with the request."""
    inp, run_dir = Inputs(spark, tables_dir), new_run_dir(spark, "selected_series")
    profile = write_parquet(inp.profile(), f"{run_dir}/station_years")
    plan = search.plan_search(_requests(inp), inp.catalog(), profile, as_of_year=current_year())
    winners = write_parquet(plan.winners.select(*KEY, "station_id", "min_days"), f"{run_dir}/selected_stations")
    rows = inp.table("daily_rows").join(winners.select("station_id").distinct(), "station_id", "left_semi")
    return selection.selected_series(winners, daily_series(current_records_by_year(rows)), profile, KEY, plan.semantics)


def load_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship search: writes every search table and returns one result row per request."""
    inp = Inputs(spark, tables_dir)
    out = new_run_dir(spark, "load_nearest")
    return search.load_nearest(inp.table("search_requests"), inp.catalog(), inp.table("daily_rows"), out,
                               as_of_year=current_year())


def load_nearest_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest-qualifying-station search under the documented quality rules."""
    plan = _plan(spark, tables_dir, DOCUMENTED).stored(new_run_dir(spark, "load_nearest_documented"))
    return plan.results().select(*search.RESULT_COLUMNS)


def compare_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen station under the default and a looser baseline policy, side by side."""
    inp = Inputs(spark, tables_dir)
    return variants.compare_policies(inp.table("search_requests"), inp.catalog(), inp.profile(), current_year())


def expand_radius_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each request, the first radius in 0.5, 1, 2, 3, 6 degrees that finds a station."""
    inp = Inputs(spark, tables_dir)
    return variants.expand_radius_search(inp.table("search_requests"), inp.catalog(), inp.profile(),
                                         as_of_year=current_year())


def station_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests each chosen station serves, to size caching and series fan-out."""
    plan = _plan(spark, tables_dir).stored(new_run_dir(spark, "station_demand"))
    return variants.station_demand(plan.results())


def qualified_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searchable catalog stations passing all gates under the default policy: a serving table."""
    inp = Inputs(spark, tables_dir)
    return variants.qualified_stations(inp.catalog(), inp.profile(), QualityPolicy(), current_year())


def repeated_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid searches asked by two or more requests, to size an answer cache."""
    return variants.repeated_searches(Inputs(spark, tables_dir).table("search_requests"))
