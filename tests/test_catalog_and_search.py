"""The catalog and the search from small tables and files made up for these tests, with their results written out."""

from __future__ import annotations

import datetime

import pytest

from nearstation.io import shared_dir
from nearstation.jobs import catalog, search
from nearstation.operators.catalog import filter_active, filter_long_record
from nearstation.plans.search import search_raw_files
from nearstation.policy import current_year
from nearstation.sources.catalog_csv import read_catalog_csv, scan_catalog
from tests.conftest import assert_same_rows

Y = current_year()
OLD, NEW = "AA000000001", "AA000000002"

STATIONS = [
    "AA000000001  40.0000 -100.0000  100.0 OLD TOWN",
    "AA000000002  40.1000 -100.0000 -999.9 ÉVREUX, NORTH                      GSN       72",
    "   ",
    "AA000000003  42.0",
]
INVENTORY = [
    f"AA000000001  40.0000 -100.0000 TMAX 1890 {Y}",
    f"AA000000001  40.0000 -100.0000 PRCP 1890 {Y}",
    f"AA000000002  40.1000 -100.0000 TMAX 1900 {Y - 1}",
    "AA000000002  40.1000 -100.0000 TAVG 1950 1960",
    "AA000000002  40.1001 -100.0000 TMIN 1950 1960",
    "",
]
OLD_PLACE = (OLD, 40.0, -100.0, "OLD TOWN")
NEW_PLACE = (NEW, 40.1, -100.0, "ÉVREUX, NORTH")
OLD_TMAX, NEW_TMAX = (*OLD_PLACE, "TMAX", 1890, Y), (*NEW_PLACE, "TMAX", 1900, Y - 1)

# One reading a month in three baseline years, the last three years and, incomplete, 1950.
KEPT = [1900, 1901, 1902, Y - 2, Y - 1, Y]
DATES = [datetime.date(year, month, 1) for year in KEPT for month in range(1, 13)] + [datetime.date(1950, 5, 1)]
REQUEST = (1, datetime.datetime(Y, 1, 1), 40.2, -100.0, None, 1900, 1, 1, 2, 1902, 2)
REQUEST_SCHEMA = """request_id long, requested_at timestamp, ref_latitude double, ref_longitude double, radius_deg double, first_year int,
    min_days int, recent_years int, trend_years int, last_base_year int, base_years int"""


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def tables(spark, tmp_path):
    for name, lines in (("station_lines", STATIONS), ("inventory_lines", INVENTORY)):
        spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string").write.parquet(f"{tmp_path}/{name}.parquet")
    delivered = [(OLD, str(d), 100, 0, None, None, None, 1, i, datetime.datetime(Y, 1, 1)) for i, d in enumerate(DATES)]
    spark.createDataFrame(delivered, """station_id string, obs_date string, tmax int, tmin int, tavg int, prcp int, snow int,
        batch_id long, line_no int, loaded_at timestamp""").write.parquet(f"{tmp_path}/daily_rows.parquet")
    spark.createDataFrame([REQUEST], REQUEST_SCHEMA).write.parquet(f"{tmp_path}/search_requests.parquet")
    return str(tmp_path)


def test_fixed_width_lines(spark, tables):
    assert_same_rows(rows_of(catalog.scan_stations(spark, tables)), [
        (1, OLD, 40.0, -100.0, 100.0, "OLD TOWN", None, None), (2, NEW, 40.1, -100.0, -999.9, "ÉVREUX, NORTH", "GSN", "72"),
        (4, "AA000000003", 42.0, None, None, None, None, None),
    ])
    assert_same_rows(rows_of(catalog.scan_inventory(spark, tables)), [
        (1, "AA", OLD, 40.0, -100.0, "TMAX", 1890, Y), (2, "AA", OLD, 40.0, -100.0, "PRCP", 1890, Y),
        (3, "AA", NEW, 40.1, -100.0, "TMAX", 1900, Y - 1), (4, "AA", NEW, 40.1, -100.0, "TAVG", 1950, 1960),
        (5, "AA", NEW, 40.1001, -100.0, "TMIN", 1950, 1960),
    ])


def test_catalog_join_and_filters(spark, tables):
    old, new = (OLD, 40.0, -100.0, 100.0, "OLD TOWN", None, None, "AA"), (NEW, 40.1, -100.0, -999.9, "ÉVREUX, NORTH", "GSN", "72", "AA")
    assert_same_rows(rows_of(catalog.join_station_inventory(spark, tables)), [
        (*old, "TMAX", 1890, Y), (*old, "PRCP", 1890, Y), (*new, "TMAX", 1900, Y - 1), (*new, "TAVG", 1950, 1960)])
    rain, mean = (*OLD_PLACE, "PRCP", 1890, Y), (*NEW_PLACE, "TAVG", 1950, 1960)
    members = {"all": [OLD_TMAX, NEW_TMAX, rain, mean], "no_tavg": [OLD_TMAX, NEW_TMAX, rain], "temps": [OLD_TMAX, NEW_TMAX], "tmax": [OLD_TMAX, NEW_TMAX]}
    assert_same_rows(rows_of(catalog.filter_elements(spark, tables)), [(name, *row) for name, rows in members.items() for row in rows])
    assert_same_rows(rows_of(catalog.profile_element_sets(spark, tables)), [(name, *[len(rows)] * 8) for name, rows in members.items()])
    assert_same_rows(rows_of(catalog.filter_active(spark, tables)), [OLD_TMAX, NEW_TMAX])
    assert_same_rows(rows_of(catalog.filter_long_record(spark, tables)), [OLD_TMAX, NEW_TMAX])


def test_old_and_late_stations_are_filtered(spark):
    rows = [(s, 1.0, 1.0, s, "TMAX", first, last) for s, first, last in (("A", 1900, Y - 1), ("B", 1901, Y), ("C", 1890, Y - 2), ("D", None, None))]
    df = spark.createDataFrame(rows, "station_id string, latitude double, longitude double, name string, element string, first_year int, last_year int")
    assert sorted(r.station_id for r in filter_active(df, Y).collect()) == ["A", "B"]
    assert sorted(r.station_id for r in filter_long_record(df, 1900).collect()) == ["A", "C"]


def test_written_catalogs_are_read_back(spark, tables, tmp_path):
    assert sorted(rows_of(catalog.write_catalog(spark, tables))) == [("all", 3), ("tmax", 2)]
    assert_same_rows(rows_of(catalog.build_catalog(spark, tables)), [OLD_TMAX, NEW_TMAX])
    searched = [(OLD, "OLD TOWN", 40.0, -100.0, 1890, Y), (NEW, "ÉVREUX, NORTH", 40.1, -100.0, 1900, Y - 1)]
    assert_same_rows(rows_of(catalog.scan_catalog(spark, tables)), searched)
    # The older form: an unnamed index column first, other names.
    old_form = tmp_path / "older" / "catalog.csv"
    old_form.parent.mkdir()
    old_form.write_text(f',ID,Latitude,Longitude,Name,Element,Firstyear,Lastyear\n7,{NEW},40.1,-100.0,"ÉVREUX, NORTH",TMAX,1900,{Y - 1}\n', encoding="utf-8")
    assert_same_rows(rows_of(read_catalog_csv(spark, str(old_form))), [NEW_TMAX])
    assert_same_rows(rows_of(scan_catalog(spark, str(old_form))), searched[1:])


def test_search_passes_over_the_nearer_station_without_data(spark, tables):
    assert rows_of(search.find_missing_stations(spark, tables)) == [(1, 1, NEW)]
    (found,) = search.load_nearest(spark, tables).collect()
    assert (found.outcome, found.station_id, found.earliest_year, found.latest_year, found.n_years) == ("found", OLD, 1900, Y, 6)
    expected = [(1, OLD, d.year, d.month, 1, d.timetuple().tm_yday, 50.0, 32.0, 41.0) for d in DATES if d.year != 1950]
    assert_same_rows(rows_of(search.selected_series(spark, tables)), expected)


def write_files(folder, stations: dict[str, str]) -> tuple[str, str, str]:
    (folder / "daily").mkdir(parents=True, exist_ok=True)
    (folder / "stations.txt").write_text("".join(line + "\n" for line in STATIONS), encoding="utf-8")
    (folder / "inventory.txt").write_text("".join(line + "\n" for line in INVENTORY), encoding="utf-8")
    for name, text in stations.items():
        (folder / "daily" / f"{name}.csv").write_text(text, encoding="utf-8")
    return f"{folder}/stations.txt", f"{folder}/inventory.txt", f"{folder}/daily"


def test_search_straight_from_raw_files(spark, tmp_path):
    text = "TMIN,TMAX,DATE\n" + "".join(f"0,100,{d}\n" for d in DATES) + "0,100,not a date\n"
    files = write_files(tmp_path, {OLD: text, NEW: "DATE,TMAX\n"})
    requests = spark.createDataFrame([REQUEST, (2, REQUEST[1], 40.2, -100.0, None, *[None] * 6), (3, REQUEST[1], None, None, None, *[None] * 6)], REQUEST_SCHEMA)
    out = f"{shared_dir(spark)}/raw-search"
    results = {r.request_id: r for r in search_raw_files(spark, requests, *files, out).collect()}
    assert [results[i].outcome for i in (1, 2, 3)] == ["found", "none_qualified", "no_candidates"]
    assert (results[1].station_id, results[1].name, results[1].n_years) == (OLD, "OLD TOWN", 6)
    series = spark.read.parquet(f"{out}/selected_series")
    assert {(r.year, r.month, r.tmax, r.tmin) for r in series.collect()} == {(d.year, d.month, 50.0, 32.0) for d in DATES if d.year != 1950}
    listed = spark.read.parquet(f"{out}/closest_with_reference").where("request_id = 1").orderBy("rank").collect()
    assert [r.station_id for r in listed] == ["REFPT", NEW, OLD]
