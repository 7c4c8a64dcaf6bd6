"""Jobs over the delivery log, on small tables made up for these tests, with their results written out."""

from __future__ import annotations

import datetime

import pytest

from nearstation.jobs import daily, streams
from nearstation.operators.audits import approx_station_days_by_country

SCHEMA = """station_id string, obs_date string, tmax int, tmin int, tavg int, prcp int, snow int, tmax_attributes string,
    tmin_attributes string, batch_id long, line_no int, loaded_at timestamp"""


def _row(station: str, date: str, tmax: int | None, batch: int, line: int):
    return (station, date, tmax, 1, None, None, None, None, None, batch, line, datetime.datetime(2026, 1, 1 + batch))


ROWS = [
    _row("AA000000001", "2026-01-01", 10, 1, 1),
    _row("AA000000001", "2026-01-01", 10, 1, 1),  # the batch was delivered twice
    _row("AA000000001", "2026-01-01", 12, 20, 1),  # a late revision
    _row("AA000000001", "2025-12-31", 7, 1, 2),
    _row("AA000000001", "2025-12-31", 7, 2, 1),
    _row("ZZ000000009", "2026-01-02", 5, 3, 1),  # no metadata line
    _row("AA000000001", "2026-02-30", 5, 3, 2),  # no such day
]


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/daily_rows.parquet")
    line = "AA000000001  40.0000 -100.0000  100.0    SOMEWHERE"
    spark.createDataFrame([(1, line)], "line_no long, line string").write.parquet(f"{tmp_path}/station_lines.parquet")
    return str(tmp_path)


def test_validation_accounts_for_every_row(spark, tables):
    failing = daily.validate_daily_rows(spark, tables, f"{tables}/out").collect()
    assert sorted((r.batch_id, r.line_no, r.reason) for r in failing) == [(3, 1, "unknown_station"), (3, 2, "bad_date")]
    passed = spark.read.parquet(f"{tables}/out/rows/faults=none")
    assert sorted(map(str, passed.collect())) == sorted(map(str, spark.createDataFrame(ROWS[:5], SCHEMA).collect()))


def test_late_rows_and_revisions(spark, tables):
    late = {r.station_id: (r.n_deliveries, r.n_late, r.max_lag_days) for r in daily.late_rows_report(spark, tables).collect()}
    assert late == {"AA000000001": (2, 1, 20), "ZZ000000009": (1, 0, 2)}
    revised = daily.delivery_revisions(spark, tables)
    (row,) = revised.collect()
    assert (str(row.obs_date), row.n_versions, row.n_deliveries, row.first_tmax, row.final_tmax) == ("2026-01-01", 2, 2, 10, 12)
    executed = revised._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    lines = executed.splitlines()
    shuffled = [lines[k + 1] for k, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(shuffled) == 2 and all("Aggregate" in line for line in shuffled)  # copies are removed before a shuffle


@pytest.mark.parametrize("job", [streams.stream_daily_deliveries, daily.merge_daily_deliveries])
def test_jobs_go_on_in_their_folder(spark, tables, job):
    first = job(spark, tables, f"{tables}/out")
    assert {(str(r.obs_date), r.station_id, r.tmax) for r in first.collect()} == {
        ("2026-01-01", "AA000000001", 12), ("2025-12-31", "AA000000001", 7), ("2026-01-02", "ZZ000000009", 5),
    }
    more = [_row("AA000000001", "2026-01-01", 15, 25, 1), _row("AA000000001", "2026-01-03", 3, 25, 2)]
    spark.createDataFrame(more, SCHEMA).write.mode("append").parquet(f"{tables}/daily_rows.parquet")
    again = sorted((str(r.obs_date), r.station_id, r.tmax) for r in job(spark, tables, f"{tables}/out").collect())
    assert again == [
        ("2025-12-31", "AA000000001", 7), ("2026-01-01", "AA000000001", 15),
        ("2026-01-02", "ZZ000000009", 5), ("2026-01-03", "AA000000001", 3),
    ]


def test_station_day_estimates_are_close(spark):
    counts = {"AA": 1, "BB": 300, "CC": 60_000}
    ids = None
    for country, n in counts.items():
        part = spark.range(n).selectExpr(f"concat('{country}', lpad(id, 9, '0')) station_id", "'2020-05-05' obs_date")
        ids = part if ids is None else ids.unionByName(part)
    found = {r.country: r.est_station_days for r in approx_station_days_by_country(ids.unionByName(ids)).collect()}
    assert all(abs(found[c] - n) <= 0.02 * n for c, n in counts.items())
