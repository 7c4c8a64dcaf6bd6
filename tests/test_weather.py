"""Heat waves, doubtful readings and the year so far on small tables made up for these tests."""

from __future__ import annotations

import datetime

from nearstation.operators import weather
from tests.conftest import assert_same_rows

SERIES = "station_id string, year int, month int, day int, doy int, tmax double, tmin double, tmid double"


def series(spark, readings):
    """Rows of a daily series from (station, date, reading), the reading being TMAX and TMID."""
    dates = [(s, datetime.date.fromisoformat(d), t) for s, d, t in readings]
    return spark.createDataFrame([(s, d.year, d.month, d.day, d.timetuple().tm_yday, t, None, t) for s, d, t in dates], SERIES)


def days(station, first, values):
    start = datetime.date.fromisoformat(first)
    return [(station, (start + datetime.timedelta(k)).isoformat(), v) for k, v in enumerate(values)]


def test_heat_waves_cross_the_turn_of_the_year(spark):
    rows = days("A", "1903-12-20", [50.0] * 24)  # the baseline: 50 from 20 December to 12 January
    rows += days("A", "2010-12-29", [60.0, 61.0, 62.0, 63.0, 50.0, 70.0, 70.0])  # four hot days, then two
    rows += days("A", "2011-06-01", [99.0] * 5)  # no limit in June
    rows += days("A", "2012-01-03", [60.0, 60.0]) + days("A", "2012-01-06", [60.0, 60.0])  # the 5th has no record
    rows += days("B", "2010-12-29", [99.0] * 5) + [("A", "2012-01-05", None)]
    clean = series(spark, rows)
    found = weather.heat_waves(clean, spark.createDataFrame([("A",)], "station_id string"))
    assert [(r.station_id, str(r.start_date), str(r.end_date), r.length, r.max_tmax, r.mean_excess) for r in found.collect()] == [
        ("A", "2010-12-29", "2011-01-01", 4, 63.0, 11.5)
    ]
    assert weather.heat_waves(clean.limit(0), found.select("station_id")).collect() == []


def test_limits_are_exceeded_by_a_tenth_of_the_readings(spark):
    readings = [("A", f"{1900 + k}-02-28", float(k)) for k in range(20)] + [("A", "1904-02-29", 99.0)]
    readings += [("A", "1956-02-28", 500.0)]
    clean = series(spark, readings).withColumn("obs_date", weather.F.make_date("year", "month", "day"))
    limits = {(r.month, r.day): r.limit for r in weather.heat_limits(clean).collect()}
    # 21 readings near 28 February, of which 19 are at least 90%; 7 March is 7 days from 28 February in common years only.
    assert limits[(2, 28)] == 18.0 and (2, 29) not in limits and (3, 8) not in limits
    assert limits[(3, 7)] == 19.0 and (2, 20) not in limits


def test_suspect_readings_and_their_reasons(spark):
    rows = [("A", f"2020-01-{d:02}", 10 + d % 3, 0, ",,S", None) for d in range(1, 31)] + [
        ("A", "2020-01-31", 900, -9999, ",,S", ",X,S"),  # far off; its missing low has no faults
        ("A", "2020-02-01", 5, 6, ", ,S", ",X,S"),  # crossed, and the low is flagged
        ("B", "2020-02-01", None, 6, None, ""),
    ]
    current = spark.createDataFrame(
        [(s, datetime.date.fromisoformat(d), *r) for s, d, *r in rows],
        "station_id string, obs_date date, tmax int, tmin int, tmax_attributes string, tmin_attributes string")
    found = [(r.station_id, str(r.obs_date), *r[2:]) for r in weather.suspect_readings(current, min_run=30).collect()]
    stuck = [("A", f"2020-01-{d:02}", "TMIN", 0, False, False, True, False) for d in range(1, 31)]
    assert_same_rows(found, [
        *stuck, ("A", "2020-01-31", "TMAX", 900, False, False, False, True),
        ("A", "2020-02-01", "TMAX", 5, False, True, False, False), ("A", "2020-02-01", "TMIN", 6, True, True, False, False),
    ])
    assert len([r for r in weather.suspect_readings(current, min_run=31).collect() if r.stuck]) == 0


def test_the_year_so_far_is_compared_with_the_same_days(spark):
    rows = [("A", "2019-01-01", 40.0), ("A", "2019-02-28", 50.0), ("A", "2019-03-01", 99.0), ("A", "2020-01-01", 45.0 + 1e-11),
            ("A", "2020-12-01", 1.0), ("A", "2024-02-29", 60.0), ("A", "2024-03-05", None), ("A", "2018-07-01", 70.0),
            ("B", "2023-01-01", 50.0), ("B", "2024-01-01", None), ("C", "2024-01-02", 50.0)]
    found = [(r.station_id, r.year, str(r.until_date), *r[3:]) for r in weather.year_so_far(series(spark, rows)).collect()]
    assert_same_rows(found, [
        ("A", 2019, "2024-02-29", 2, 45.0, 2, 0.0), ("A", 2020, "2024-02-29", 1, 45.0, 2, 0.0), ("A", 2024, "2024-02-29", 1, 60.0, 1, 15.0),
        ("C", 2024, "2024-01-02", 1, 50.0, 1, None),
    ])
