"""Queries without reference SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import math
from collections import defaultdict

import pandas as pd

from nearstation.jobs import daily
from tests.conftest import assert_same_rows, data_dir, duck


def _number(text):
    text = (text or "").strip()
    if not text:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def _date(text):
    try:
        if len(text) == 10 and text[4] == "-" and text[7] == "-":
            return dt.date.fromisoformat(text)
    except (TypeError, ValueError):
        pass
    return None


def _parse_files(tables_dir):
    lines = pd.read_parquet(f"{tables_dir}/station_files.parquet")
    headers = {r.file_name: next(csv.reader([r.line])) for r in lines[lines.line_no == 1].itertuples()}
    out = []
    for r in lines[lines.line_no > 1].itertuples():
        if r.file_name not in headers:
            continue
        names = [h.strip().upper() for h in headers[r.file_name]]
        fields = next(csv.reader([r.line]), [])
        pick = {n: (fields[names.index(n)] if n in names and names.index(n) < len(fields) else None) for n in ("DATE", "TMAX", "TMIN")}
        date_text = (pick["DATE"] or "").strip()
        out.append((r.file_name[:-4], _date(date_text), _number(pick["TMAX"]), _number(pick["TMIN"])))
    return out


def test_scan_daily_matches_python_csv(spark):
    tables_dir = data_dir("sf0.01")
    assert_same_rows([tuple(r) for r in daily.scan_daily(spark, tables_dir).collect()], _parse_files(tables_dir))


def _clean(rows, min_days=15):
    def f(v):
        return None if v is None or v == -9999 else v

    series = []
    for sid, d, tmax, tmin in rows:
        tmax, tmin = f(tmax), f(tmin)
        tmid = None if tmax is None or tmin is None else (tmax + tmin) / 2
        conv = [None if t is None else t / 10 * 9 / 5 + 32 for t in (tmax, tmin, tmid)]
        series.append((sid, d.year, d.month, d.day, d.timetuple().tm_yday, *conv))
    months = defaultdict(lambda: [0, 0])
    for sid, y, m, *_rest in series:
        months[(sid, y, m)][0] += 1
    for sid, y, m, _d, _doy, tmax, *_ in series:
        months[(sid, y, m)][1] += tmax is not None
    years = defaultdict(list)
    for (sid, y, m), (_n, n_tmax) in months.items():
        years[(sid, y)].append(n_tmax)
    latest = defaultdict(int)
    for sid, y in years:
        latest[sid] = max(latest[sid], y)
    kept = {k for k, v in years.items() if (len(v) == 12 and min(v) >= min_days) or latest[k[0]] == k[1]}
    return [r for r in series if (r[0], r[1]) in kept]


def test_clean_station_files_matches_python(spark):
    tables_dir = data_dir("sf0.01")
    rows = [r for r in _parse_files(tables_dir) if r[1] is not None]
    actual = [tuple(r) for r in daily.clean_station_files(spark, tables_dir).collect()]
    assert_same_rows(actual, _clean(rows))


def test_approx_record_length_quantiles_within_stated_error(spark):
    tables_dir = data_dir("sf0.1")
    exact = {r.station_id: r.n_years for r in daily.record_summary(spark, tables_dir).collect()}
    by_country = defaultdict(list)
    for sid, n in exact.items():
        by_country[sid[:2]].append(n)
    got = daily.approx_record_length_quantiles(spark, tables_dir).collect()
    assert {r.country for r in got} == set(by_country)
    for r in got:
        values = sorted(by_country[r.country])
        n = len(values)
        assert r.n_stations == n
        for q, est in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r.country, q)


def test_approx_station_days_within_two_percent(spark):
    tables_dir = data_dir("sf0.1")
    exact = dict(
        ((c, y), n)
        for c, y, n in duck(tables_dir).execute(
            """SELECT substr(station_id, 1, 2), CAST(year(CAST(obs_date AS DATE)) AS INTEGER),
                      count(DISTINCT (station_id, obs_date))
               FROM daily_rows
               WHERE regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(obs_date AS DATE) IS NOT NULL
               GROUP BY ALL"""
        ).fetchall()
    )
    got = {(r.country, r.year): r.est_station_days for r in daily.approx_station_days_by_country(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)
