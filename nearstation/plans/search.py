"""The nearest-qualifying-station search for a table of requests.

Two independent branches meet in one join: the spatial branch pairs
requests with catalog stations inside their boxes and ranks the nearest
candidates; the record branch profiles every station's years once. Each
candidate station is then judged under the thresholds of the requests that
need it, and the least-ranked qualifying candidate wins.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstation.io import write_parquet
from nearstation.operators import selection, spatial
from nearstation.operators.catalog import join_station_inventory, searchable_stations, tmax_catalog
from nearstation.operators.cleaning import daily_series, monthly_valid_counts, station_year_profile
from nearstation.policy import AS_CODED, DOCUMENTED, VERDICT_KEYS, QualityPolicy, current_year
from nearstation.sources.deliveries import current_records_by_year
from nearstation.sources.raw_files import RawFileTables

# What a search's answer depends on: the point, the box and the thresholds.
SEARCH_COLUMNS = ["ref_latitude", "ref_longitude", "radius_deg", *VERDICT_KEYS]

RESULT_COLUMNS = [
    "request_id", "outcome", "station_id", "name", "earliest_year", "latest_year", "n_years",
    "latitude", "longitude", "ref_latitude", "ref_longitude", "miles_from_ref",
]


def record_profile(current: DataFrame, semantics: str = AS_CODED) -> DataFrame:
    """Station-year profile of the current records, ready for any thresholds."""
    series = daily_series(current)
    return station_year_profile(monthly_valid_counts(series, with_valid_days=semantics == DOCUMENTED))


@dataclass
class SearchPlan:
    """Lazy DataFrames of one search over a table of resolved requests.

    ``ranked``, ``judged_once`` and ``eligible_once`` hold one group of rows
    per distinct search; the other tables are per request.
    """

    requests: DataFrame
    ranked: DataFrame
    judged_once: DataFrame
    eligible_once: DataFrame
    key: list[str]
    semantics: str
    max_candidates: int

    def stored(self, out_dir: str) -> SearchPlan:
        """The same search with its judged candidates written to ``out_dir``, for tables that read them more than once."""
        judged = write_parquet(self.judged_once, f"{out_dir}/candidates")
        return replace(self, ranked=judged.select(*SEARCH_COLUMNS, *spatial.CANDIDATE_COLUMNS), judged_once=judged)

    def _per_request(self, per_search: DataFrame) -> DataFrame:
        asked = self.requests.where(F.col("valid")).select(*dict.fromkeys([*self.key, *SEARCH_COLUMNS]))
        return asked.hint("merge").join(per_search.hint("merge"), SEARCH_COLUMNS)

    @property
    def candidates(self) -> DataFrame:
        return self._per_request(self.ranked).select(*self.key, *spatial.CANDIDATE_COLUMNS)

    @property
    def judged(self) -> DataFrame:
        return self._per_request(self.judged_once)

    @property
    def winners(self) -> DataFrame:
        """Picked once per distinct search, so one row and not 50 goes to each request."""
        return self._per_request(selection.first_qualifying(self.judged_once, SEARCH_COLUMNS))

    def summary(self) -> DataFrame:
        eligible = self._per_request(self.eligible_once)
        return selection.search_summary(self.requests, eligible, self.winners, self.key, self.max_candidates)

    def audit(self) -> DataFrame:
        return selection.candidate_audit(self.judged, self.winners, self.key)

    def information(self) -> DataFrame:
        return selection.station_information(self.requests, self.winners, self.key)

    def reference_lists(self) -> DataFrame:
        return spatial.closest_with_reference(self.requests, self.candidates, self.key)

    def results(self) -> DataFrame:
        """Selection record plus outcome, one row per request.

        The outcome needs only the candidates, so nothing else is counted.
        """
        counted = self.judged_once.groupBy(*SEARCH_COLUMNS).agg(F.count(F.lit(1)).alias("n_eligible"))
        outcome = replace(self, eligible_once=counted).summary().select(*self.key, "outcome")
        return self.information().join(outcome, self.key)


def eligible_pairs(requests: DataFrame, stations: DataFrame, key: list[str]) -> DataFrame:
    """Requests paired with searchable stations in their box whose record starts early enough."""
    pairs = spatial.box_pairs(requests, stations, key)
    return spatial.with_distance(pairs).select(
        *dict.fromkeys([*key, "station_id", "name", "latitude", "longitude", "miles_from_ref"])
    )


def plan_search(requests: DataFrame, catalog: DataFrame, profile: DataFrame, *,
                key: list[str] | None = None, semantics: str = AS_CODED, as_of_year: int | None = None,
                max_candidates: int = 50, trend_window: int = 30) -> SearchPlan:
    """Build the search over resolved requests (``build_requests`` rows).

    Requests with the same point, radius and thresholds have the same
    answer, and a popular point can account for a large share of all
    requests. The spatial join, ranking and judging therefore run once per
    distinct search, and the results are joined back to the requests that
    asked it. Only as many stations are ranked as can be among the nearest.
    """
    key = key or ["request_id"]
    y = current_year() if as_of_year is None else as_of_year
    stations = searchable_stations(catalog, y)
    searches = requests.where(F.col("valid")).select(*SEARCH_COLUMNS).distinct().withColumn("valid", F.lit(True))
    eligible = eligible_pairs(searches, stations, SEARCH_COLUMNS).groupBy(*SEARCH_COLUMNS).agg(F.count(F.lit(1)).alias("n_eligible"))
    near = eligible_pairs(spatial.nearest_reach(searches, stations, max_candidates), stations, SEARCH_COLUMNS)
    ranked = spatial.rank_candidates(near, SEARCH_COLUMNS, max_candidates)
    judged_once = selection.judge_candidates(ranked, searches, profile, SEARCH_COLUMNS, semantics, y, trend_window)
    return SearchPlan(requests, ranked, judged_once, eligible, key, semantics, max_candidates)


def load_nearest(search_requests: DataFrame, catalog: DataFrame, daily_rows: DataFrame, out_dir: str, *,
                 policy: QualityPolicy = QualityPolicy(), as_of_year: int | None = None) -> DataFrame:
    """Find every request's nearest qualifying station from the delivery log; see ``search_records``."""

    def records(stations: DataFrame | None) -> DataFrame:
        wanted = daily_rows if stations is None else daily_rows.join(stations, "station_id", "left_semi")
        return current_records_by_year(wanted)

    return search_records(search_requests, catalog, records, out_dir, policy=policy, as_of_year=as_of_year)


def search_raw_files(spark: SparkSession, search_requests: DataFrame, stations_path: str, inventory_path: str,
                     station_folder: str, out_dir: str, *, policy: QualityPolicy = QualityPolicy(),
                     as_of_year: int | None = None) -> DataFrame:
    """Find every request's nearest qualifying station from two text files and a folder of per-station CSV files.

    The files are first imported into typed tables under ``out_dir``. A
    station is judged on the lines of its own file: a date on two lines counts
    twice, a line without a valid date not at all. A candidate without a file
    never qualifies. Everything else is as in ``search_records``.
    """
    files = RawFileTables(spark, f"{out_dir}/files")
    files.import_files(stations_path, inventory_path, station_folder)
    catalog = tmax_catalog(join_station_inventory(files.stations(), files.inventory()))

    def records(stations: DataFrame | None) -> DataFrame:
        dated = files.daily().where(F.col("obs_date").isNotNull())
        return dated if stations is None else dated.join(stations, "station_id", "left_semi")

    return search_records(search_requests, catalog, records, out_dir, policy=policy, as_of_year=as_of_year)


def search_records(search_requests: DataFrame, catalog: DataFrame, records: Callable[[DataFrame | None], DataFrame],
                   out_dir: str, *, policy: QualityPolicy = QualityPolicy(), as_of_year: int | None = None) -> DataFrame:
    """Find every request's nearest qualifying station and write the search's tables.

    ``records`` gives the station-day records to judge by, of all stations or
    of those in a table of ``station_id``.

    Writes, under ``out_dir``: ``requests`` (resolved thresholds),
    ``station_years`` (the record profile), ``candidates`` (ranked and
    judged, per distinct search), ``selected_stations`` (request to chosen
    station), ``closest_with_reference``, ``candidate_audit``,
    ``search_summary``, ``selected_series`` (the clean daily series of each
    request's station) and ``results``. Each stage is read back from
    storage, which cuts lineage and survives lost executors. Returns the
    ``results`` table: one row per request.
    """
    y = current_year() if as_of_year is None else as_of_year
    key = ["request_id"]
    requests = write_parquet(spatial.build_requests(search_requests, policy), f"{out_dir}/requests")
    profile = write_parquet(record_profile(records(None), policy.semantics), f"{out_dir}/station_years")
    plan = plan_search(requests, catalog, profile, key=key, semantics=policy.semantics, as_of_year=y,
                       max_candidates=policy.max_candidates, trend_window=policy.trend_window).stored(out_dir)
    winners = write_parquet(plan.winners.select(*key, "station_id", "min_days"), f"{out_dir}/selected_stations")
    series = daily_series(records(winners.select("station_id").distinct()))
    outputs = {
        "closest_with_reference": plan.reference_lists(),
        "candidate_audit": plan.audit(),
        "search_summary": plan.summary(),
        "selected_series": selection.selected_series(winners, series, profile, key, policy.semantics),
        "results": plan.results().select(*RESULT_COLUMNS),
    }
    # These all read the stored candidates and not each other, so they run
    # as concurrent Spark jobs and share the cluster's task slots.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        written = {name: pool.submit(write_parquet, df, f"{out_dir}/{name}") for name, df in outputs.items()}
        tables = {name: job.result() for name, job in written.items()}
    return tables["results"]
