"""Plan shapes and properties that must hold whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearstation.jobs import daily, search
from nearstation.jobs.common import Inputs
from nearstation.operators.spatial import build_requests
from nearstation.plans.daily import clean_daily
from nearstation.plans.search import plan_search
from nearstation.policy import current_year
from tests.conftest import assert_same_rows, data_dir


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [search.load_nearest_documented, search.nearest_stations, daily.station_verdict,
                                 daily.scan_daily, search.selected_series, search.compare_policies])
def test_no_python_and_no_nested_loops(spark, job):
    text = _plan_text(job(spark, data_dir("sf0.01")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                   "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in text, banned


def test_top_candidates_use_group_limit(spark):
    plan = search.nearest_stations(spark, data_dir("sf0.01"))
    assert "WindowGroupLimit" in plan._jdf.queryExecution().optimizedPlan().toString()


def test_inputs_are_pruned_and_filtered_at_the_scan(spark):
    text = _plan_text(daily.orphan_observations(spark, data_dir("sf0.01")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "daily_rows" in line][0]
    assert "tmax_attributes" not in scan and "DataFilters" in scan


def test_raising_min_days_never_adds_a_row(spark):
    rows = Inputs(spark, data_dir("odd")).table("daily_rows")
    counts = [clean_daily(rows, m).count() for m in (1, 10, 15, 20, 28, 31)]
    assert counts == sorted(counts, reverse=True)


def test_a_batch_equals_its_requests_run_singly(spark):
    inp = Inputs(spark, data_dir("sf0.1"))
    catalog, profile = inp.catalog(), inp.profile()
    requests = inp.table("search_requests")
    picked = [r.request_id for r in requests.orderBy("request_id").limit(6).collect()]
    batch = plan_search(build_requests(requests), catalog, profile, as_of_year=current_year()).results()
    expected = [tuple(r) for r in batch.where(F.col("request_id").isin(picked)).collect()]
    single = []
    for rid in picked:
        one = build_requests(requests.where(F.col("request_id") == rid))
        single += [tuple(r) for r in plan_search(one, catalog, profile, as_of_year=current_year()).results().collect()]
    assert_same_rows(single, expected)


def test_row_order_and_partitioning_do_not_matter(spark, tmp_path):
    from nearstation.jobs import daily_sql, search_sql
    from tests.conftest import compare_with_sql, duck

    source = data_dir("odd")
    shuffled = str(tmp_path / "tables")
    for name in ("station_lines", "inventory_lines", "daily_rows", "search_requests", "station_files"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        df.orderBy(F.rand(17)).repartition(5).write.parquet(f"{shuffled}/{name}.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        con = duck(source)
        compare_with_sql(daily.station_verdict(spark, shuffled), con, daily_sql.STATION_VERDICT_SQL)
        compare_with_sql(daily.merge_daily_deliveries(spark, shuffled), con, daily_sql.MERGE_DAILY_DELIVERIES_SQL)
        compare_with_sql(search.load_nearest(spark, shuffled), con, search_sql.LOAD_NEAREST_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
