"""Handing out one station's series to many requests, on tables made up for this test."""

from __future__ import annotations

from nearstation.operators import selection
from nearstation.operators.cleaning import SERIES_COLUMNS
from nearstation.policy import AS_CODED
from tests.conftest import assert_same_rows


def test_a_series_is_unfolded_for_its_requests_after_the_join(spark, monkeypatch):
    monkeypatch.setattr(selection, "REQUESTS_PER_LIST", 3)
    asked = [(n, "A", 15) for n in range(20)] + [(20, "A", 1), (21, "B", 15), (22, "C", 15)]
    winners = spark.createDataFrame(asked, "request_id long, station_id string, min_days int")
    # 2001 is complete only for the request that asks for one day a month.
    years = [("A", 2000, 12, 20, False), ("A", 2001, 12, 5, False), ("A", 2002, 1, 1, True), ("B", 2002, 1, 1, True)]
    profile = spark.createDataFrame(years, "station_id string, year int, n_months long, min_tmax_days long, is_latest boolean")
    days = [(s, y, 1, d, d, 50.0 + d, 40.0, 45.0) for s, y, *_ in years for d in (1, 2)]
    schema = "station_id string, year int, month int, day int, doy int, tmax double, tmin double, tmid double"
    found = selection.selected_series(winners, spark.createDataFrame(days, schema), profile, ["request_id"], AS_CODED)
    assert found.columns == ["request_id", *SERIES_COLUMNS]
    assert_same_rows(found.collect(), [
        (n, *day) for n, station, least in asked for day in days if day[0] == station and (day[1] != 2001 or least == 1)
    ])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index("Join")
