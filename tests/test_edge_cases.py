"""Hand-built inputs for the rules that the generated tables rarely hit.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from nearstation.functions.geo import haversine_miles
from nearstation.operators import catalog as cat
from nearstation.operators import cleaning, quality, spatial
from nearstation.plans.search import plan_search
from nearstation.policy import AS_CODED, DOCUMENTED, QualityPolicy

SERIES_SCHEMA = "station_id string, obs_date date, tmax double, tmin double"


def _completeness_rows():
    rows = []
    day = dt.date(2010, 1, 1)
    while day <= dt.date(2017, 1, 10):
        tmax, tmin = 200.0, 100.0
        keep = True
        if day.year == 2011 and day.month == 3:
            keep = False
        if day.year == 2012 and day.month == 2 and 16 <= day.day <= 29:
            tmax = None
        if day.year == 2013 and day.month == 2 and 15 <= day.day <= 28:
            tmax = None
        if day.year == 2014:
            tmin = None
        if day.year == 2015 and day.month == 7:
            tmax = -9999.0
        if day.year == 2016 and day.month == 6:
            keep = day.day <= 8
            if keep:
                rows.append(("S", day, tmax, tmin))
        if keep:
            rows.append(("S", day, tmax, tmin))
        day += dt.timedelta(days=1)
    return rows


@pytest.mark.parametrize("semantics,n_rows,kept", [
    (AS_CODED, 1458, {2010, 2012, 2014, 2016, 2017}),
    (DOCUMENTED, 741, {2010, 2012, 2017}),
])
def test_year_completeness_rules(spark, semantics, n_rows, kept):
    daily = spark.createDataFrame(_completeness_rows(), SERIES_SCHEMA)
    clean = cleaning.clean_series(cleaning.daily_series(daily), 15, semantics)
    assert clean.count() == n_rows
    assert {r.year for r in clean.select("year").distinct().collect()} == kept


def test_dropped_years_audit_reasons(spark):
    series = cleaning.daily_series(spark.createDataFrame(_completeness_rows(), SERIES_SCHEMA))
    monthly = cleaning.monthly_valid_counts(series)
    audit = cleaning.dropped_years_audit(monthly, cleaning.station_year_profile(monthly), 15)
    got = sorted((r.year, r.reason, r.month, r["count"]) for r in audit.collect())
    assert got == [(2011, "missing_months", None, 11), (2013, "short_month", 2, 14), (2015, "short_month", 7, 0)]


GATE_STATIONS = {
    "FULL": list(range(1900, 2023)),
    "BASE31": list(range(1925, 2023)),
    "BASE30": list(range(1926, 2023)),
    "GAP1996": [y for y in range(1900, 2023) if y != 1996],
    "GAP1997": [y for y in range(1900, 2023) if y != 1997],
    "GAP2020": [y for y in range(1900, 2023) if y != 2020],
    "ENDS2021": list(range(1900, 2022)),
    "OLD": list(range(1900, 1961)),
    "SHORT": list(range(2018, 2023)),
}
CODED_FAILS = {"BASE30": {"baseline"}, "GAP1997": {"trend"}, "GAP2020": {"trend"}, "ENDS2021": {"trend"},
               "OLD": {"trend"}, "SHORT": {"recent", "trend", "baseline"}}
DOCUMENTED_FAILS = {"GAP2020": {"recent"}, "OLD": {"recent", "trend"}, "SHORT": {"recent", "trend", "baseline"}}


def _profile(spark, stations):
    rows = [(sid, y, 12, 31, 31, y == max(years)) for sid, years in stations.items() for y in years]
    return spark.createDataFrame(
        rows, "station_id string, year int, n_months long, min_tmax_days long, min_valid_days long, is_latest boolean"
    )


@pytest.mark.parametrize("semantics,fails", [(AS_CODED, CODED_FAILS), (DOCUMENTED, DOCUMENTED_FAILS)])
def test_station_gates(spark, semantics, fails):
    verdicts = quality.station_verdict(_profile(spark, GATE_STATIONS), QualityPolicy(semantics=semantics), 2022)
    for r in verdicts.collect():
        failed = {g for g, ok in (("recent", r.recent_ok), ("trend", r.trend_ok), ("baseline", r.baseline_ok)) if not ok}
        assert failed == fails.get(r.station_id, set()), r.station_id
        assert r.qualifies == (not failed)


@pytest.mark.parametrize("p,s,miles", [
    ((0, 0), (0, 0), 0.0), ((0, 0), (1, 0), 69.045225), ((60, 0), (60, 1), 34.522284),
    ((60, 0), (62.9, 0), 200.231153), ((60, 0), (60, 3), 103.558964), ((0, 0), (0, 180), 12428.140538),
])
def test_haversine_miles(spark, p, s, miles):
    df = spark.createDataFrame([(float(p[0]), float(p[1]), float(s[0]), float(s[1]))], "a double, b double, c double, d double")
    got = df.select(haversine_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert math.isclose(got, miles, abs_tol=1e-6)


def test_box_is_strict_and_does_not_wrap(spark):
    reqs = spark.createDataFrame(
        [(1, 60.0, 0.0), (2, 0.0, 179.5)], "request_id long, ref_latitude double, ref_longitude double"
    ).withColumns({"radius_deg": F.lit(3.0), "valid": F.lit(True)})
    st = spark.createDataFrame(
        [("A", 60.0, 1.0), ("B", 62.9, 0.0), ("EDGE", 60.0, 3.0), ("WRAP", 0.0, -179.5), ("NAN", float("nan"), 0.0),
         ("NULL", None, 0.0)],
        "station_id string, latitude double, longitude double",
    )
    pairs = {(r.request_id, r.station_id) for r in spatial.box_pairs(reqs, st, ["request_id"]).collect()}
    assert pairs == {(1, "A"), (1, "B")}


def test_grid_join_equals_pairwise_box(spark):
    # Made-up random stations and requests with varied radii.
    import random

    rnd = random.Random(7)
    st = spark.createDataFrame(
        [(f"S{i}", rnd.uniform(-95, 95), rnd.uniform(-185, 185)) for i in range(400)],
        "station_id string, latitude double, longitude double",
    )
    reqs = spark.createDataFrame(
        [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180), rnd.choice([0.01, 0.3, 1.0, 2.5, 3.0, 7.0, 40.0, 400.0]))
         for i in range(300)],
        "request_id long, ref_latitude double, ref_longitude double, radius_deg double",
    ).withColumn("valid", F.lit(True))
    grid = {(r.request_id, r.station_id) for r in spatial.box_pairs(reqs, st, ["request_id"]).collect()}
    brute = {
        (q.request_id, s.station_id)
        for q in reqs.collect() for s in st.collect()
        if abs(s.latitude - q.ref_latitude) < q.radius_deg and abs(s.longitude - q.ref_longitude) < q.radius_deg
    }
    assert grid == brute


@pytest.mark.parametrize("value,text", [(2.675, "2.67"), (45.125, "45.12"), (45.6, "45.6"), (45.0, "45.0"),
                                        (-111.05, "-111.05")])
def test_labels_round_like_the_loader(spark, value, text):
    df = spark.createDataFrame([("X", value, value)], "station_id string, latitude double, longitude double")
    label = cat.station_labels(df).first().label
    assert label == f"{text} latitude {text} longitude"


def _search(spark, chain, policy=QualityPolicy(), extra_stations=()):
    """Stations due north of (40, -100) at 0.01 degree steps, in the order given."""
    catalog = spark.createDataFrame(
        [(sid, 40.0 + 0.01 * (i + 1), -100.0, sid, "TMAX", 1900, 2022) for i, sid in enumerate(chain)],
        "station_id string, latitude double, longitude double, name string, element string, first_year int, last_year int",
    )
    requests = spatial.build_requests(
        spark.createDataFrame([(1, 40.0, -100.0)], "request_id long, ref_latitude double, ref_longitude double")
        .withColumns({c: F.lit(None).cast(t) for c, t in [("radius_deg", "double"), ("first_year", "int"),
                      ("min_days", "int"), ("recent_years", "int"), ("trend_years", "int"),
                      ("last_base_year", "int"), ("base_years", "int")]}),
        policy,
    )
    with_rows = {sid: GATE_STATIONS[sid.split("_")[0]] for sid in chain if sid.split("_")[0] in GATE_STATIONS}
    plan = plan_search(requests, catalog, _profile(spark, with_rows), as_of_year=2022, semantics=policy.semantics)
    return plan


@pytest.mark.parametrize("chain,policy,outcome,winner,checked", [
    (["FULL", "BASE31"], QualityPolicy(), "found", "FULL", 1),
    (["BASE30", "GAP1997", "FULL"], QualityPolicy(), "found", "FULL", 3),
    (["BASE30", "GAP1997", "FULL"], QualityPolicy(last_base_year=1980), "found", "BASE30", 1),
    (["NODATA", "FULL"], QualityPolicy(), "found", "FULL", 2),
    (["OLD", "SHORT"], QualityPolicy(), "none_qualified", None, 2),
    ([f"SHORT_{i:02d}" for i in range(50)] + ["FULL"], QualityPolicy(), "none_qualified", None, 50),
    ([], QualityPolicy(), "no_candidates", None, 0),
])
def test_selection_scenarios(spark, chain, policy, outcome, winner, checked):
    plan = _search(spark, chain, policy)
    summary = plan.summary().first()
    assert (summary.outcome, summary.n_checked) == (outcome, checked)
    assert summary.n_eligible == len(chain)
    info = plan.information().first()
    assert info.station_id == winner
    if winner == "FULL":
        assert (info.earliest_year, info.latest_year, info.n_years) == (1900, 2022, 123)
    audit = {r.station_id: r.status for r in plan.audit().collect()}
    if "NODATA" in chain:
        assert audit["NODATA"] == "no_data"
    refs = plan.reference_lists().where("rank = 0").first()
    assert (refs.latitude is None) == (outcome == "no_candidates")
