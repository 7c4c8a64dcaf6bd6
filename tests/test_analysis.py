"""Analysis of station records on small tables made up for these tests, with their results written out."""

from __future__ import annotations

import datetime

import pytest

from nearstation.operators import analysis
from tests.conftest import assert_same_rows

SERIES = "station_id string, year int, month int, day int, doy int, tmax double, tmin double, tmid double"


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_gaps_run_across_months_and_years(spark):
    records = [
        ("A", "2020-01-03", 10), ("A", "2020-01-04", None), ("A", "2020-03-01", 10), ("A", "2021-01-02", 10),
        ("B", "2021-12-31", -9999),
        ("C", "2022-01-01", 10),
        ("D", "2022-01-01", 10), ("D", "2022-01-02", None),
    ]
    current = spark.createDataFrame([(s, datetime.date.fromisoformat(d), t) for s, d, t in records], "station_id string, obs_date date, tmax int")
    expected = [
        ("A", "day", "2020-01-01", "2020-01-02", 2, 2, 0), ("A", "day", "2020-01-04", "2020-02-29", 57, 56, 1),
        ("A", "day", "2020-03-02", "2021-01-01", 306, 306, 9), ("A", "month", "2020-02-01", "2020-02-29", 1, 29, 1),
        ("A", "month", "2020-04-01", "2020-12-31", 9, 275, 9),
        ("B", "day", "2021-01-01", "2021-12-31", 365, 364, 12), ("B", "month", "2021-01-01", "2021-11-30", 11, 334, 11),
        ("D", "day", "2022-01-02", "2022-01-02", 1, 0, 0),
    ]
    found = [(*r[:2], str(r[2]), str(r[3]), *r[4:]) for r in rows_of(analysis.station_series_gaps(current, min_days=1))]
    assert sorted(found) == expected
    short = {r[:3]: r[6] for r in [(*r[:2], str(r[2]), *r[3:]) for r in rows_of(analysis.station_series_gaps(current, min_days=2))]}
    assert short[("A", "day", "2020-01-01")] == 1 and short[("A", "day", "2020-03-02")] == 11
    assert rows_of(analysis.station_series_gaps(current.limit(0))) == []


def year_of(station: str, year: int, tmid: float | None, months: int = 12) -> list[tuple]:
    """One reading in each month of a year."""
    return [(station, year, m, 1, 1, 60.0, None if tmid is None else 40.0, tmid) for m in range(1, months + 1)]


def test_anomalies_average_to_zero_over_the_baseline(spark):
    rows = year_of("A", 1900, 50.0) + year_of("A", 1901, 60.0) + year_of("A", 1902, 99.0, 11) + year_of("A", 1960, 70.0)
    rows += year_of("A", 1961, None) + year_of("B", 1960, 70.0)
    yearly = analysis.yearly_means(analysis.monthly_sums(spark.createDataFrame(rows, SERIES)))
    expected = [
        ("A", 1900, 60.0, 40.0, 50.0, 55.0, 2, -5.0), ("A", 1901, 60.0, 40.0, 60.0, 55.0, 2, 5.0),
        ("A", 1960, 60.0, 40.0, 70.0, 55.0, 2, 15.0), ("A", 1961, 60.0, None, None, 55.0, 2, None),
        ("B", 1960, 60.0, 40.0, 70.0, None, 0, None),
    ]
    assert_same_rows(rows_of(analysis.annual_anomalies(yearly, min_days=1)), expected)
    assert rows_of(analysis.annual_anomalies(yearly, min_days=2)) == []


def test_trends_of_chosen_stations(spark):
    rows = [r for year, mean in [(1900, 48.0), (1901, 50.0), (1990, 90.0), (2017, 51.0), (2018, 52.0), (2020, 54.0), (2021, 99.0)]
            for r in year_of("A", year, mean)] + year_of("B", 2020, 60.0) + year_of("C", 2021, 60.0, 3)
    yearly = analysis.yearly_means(analysis.monthly_sums(spark.createDataFrame(rows, SERIES)))
    requests = spark.createDataFrame([(i, 1, 1900, 1955) for i in range(1, 6)] + [(6, 1, 1901, 1955)],
                                     "request_id long, min_days int, first_year int, last_base_year int")
    winners = spark.createDataFrame([(1, "A", 5.0, 1), (2, "A", 7.0, 1), (3, "B", 1.0, 1), (4, "C", 2.0, 1), (6, "A", 5.0, 1)],
                                    "request_id long, station_id string, miles_from_ref double, min_days int")
    recent = (51.0 + 52.0 + 54.0) / 3
    expected = [
        (1, "A", 5.0, 49.0, recent, 3, recent - 49.0, 10.0), (2, "A", 7.0, 49.0, recent, 3, recent - 49.0, 10.0),
        (3, "B", 1.0, None, 60.0, 1, None, None), (4, "C", 2.0, None, None, 0, None, None),
        (5, None, None, None, None, None, None, None), (6, "A", 5.0, 50.0, recent, 3, recent - 50.0, 10.0),
    ]
    assert_same_rows(rows_of(analysis.location_trends(requests, winners, yearly, 2021)), expected)


def test_each_station_counts_once_in_a_cell(spark):
    rows = [r for s, shift in (("A", 0.0), ("B", 2.0), ("C", 50.0)) for year, mean in ((1900, 50.0), (1901, 52.0), (1990, 55.0 + shift))
            for r in year_of(s, year, mean)]
    monthly = analysis.monthly_sums(spark.createDataFrame(rows, SERIES))
    places = [("A", 41.0, -101.0), ("A", 41.5, -101.0), ("A", 46.0, -101.0), ("B", 44.9, -100.1), ("C", 41.0, -101.0), ("B", 40.0, -105.0)]
    catalog = spark.createDataFrame(places, "station_id string, latitude double, longitude double")
    stations = spark.createDataFrame([("A",), ("B",)], "station_id string")
    cells = analysis.gridded_anomalies(monthly, analysis.yearly_means(monthly), stations, catalog, min_days=1)
    expected = [(lat, -105.0, year, m, n, anomaly) for m in range(1, 13) for lat, year, n, anomaly in [
        (40.0, 1900, 2, -1.0), (40.0, 1901, 2, 1.0), (40.0, 1990, 2, 5.0), (45.0, 1900, 1, -1.0), (45.0, 1901, 1, 1.0), (45.0, 1990, 1, 4.0)]]
    assert_same_rows(rows_of(cells), expected)


def test_records_name_the_first_year_that_reached_them(spark):
    rows = [("A", y, 2, 29, 60, high, low, None) for y, high, low in ((1904, 50.0, 30.0), (1908, 70.0, 20.0), (1912, 70.0, None), (1916, None, 20.0))]
    rows += [("A", 1904, 3, 1, 61, None, 10.0, None), ("A", 1905, 3, 2, 61, None, None, None)]
    expected = [("A", 2, 29, 190 / 3, 70 / 3, 70.0, 1908, 20.0, 1908), ("A", 3, 1, None, 10.0, None, None, 10.0, 1904)]
    assert_same_rows(rows_of(analysis.station_almanac(spark.createDataFrame(rows, SERIES))), expected)
