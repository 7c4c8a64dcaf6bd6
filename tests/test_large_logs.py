"""How the work on a long delivery log is dealt out, on small tables made up for these tests."""

from __future__ import annotations

import datetime

import pytest

from nearstation.operators.analysis import station_series_gaps
from nearstation.sources.deliveries import current_records, current_records_by_year

SCHEMA = """station_id string, obs_date string, tmax int, tmin int, tavg int, prcp int, snow int,
    batch_id long, line_no int, loaded_at timestamp"""


@pytest.fixture
def log(spark):
    loaded = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([("A", "2020-01-01", t, 0, 0, 0, 0, t, 1, loaded) for t in (1, 2, 2)], SCHEMA)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("merge", [current_records, current_records_by_year])
def test_deliveries_are_dealt_out_before_they_are_sorted(log, merge):
    assert [r.tmax for r in merge(log).collect()] == [2]
    above, *below = _plan(merge(log)).split("Exchange ")
    assert "SortAggregate" in above and len(below) == 1 and "Sort" not in below[0]


def test_gaps_are_sorted_in_a_set_number_of_parts(log):
    assert "REPARTITION_BY_NUM" in _plan(station_series_gaps(current_records(log)))
