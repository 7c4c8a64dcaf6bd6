"""Reference SQL (DuckDB dialect) for the jobs over delivered daily records."""

from nearstation.jobs.catalog_sql import AS_OF_YEAR, CATALOG_CTE, STATIONS_CTE

VALID_DATE = "(regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(obs_date AS DATE) IS NOT NULL)"

# The latest delivery of each station-day with a valid date.
CURRENT_CTE = f"""
current_rows AS (
  SELECT station_id, CAST(obs_date AS DATE) AS obs_date, tmax, tmin, tavg, prcp, snow, batch_id, loaded_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, obs_date
                                 ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) AS rn
    FROM daily_rows WHERE {VALID_DATE}
  ) WHERE rn = 1
)"""

SENTINEL_CTE = CURRENT_CTE + """,
sentinel AS (
  SELECT station_id, obs_date,
         CASE WHEN tmax IS NULL OR tmax = -9999 THEN NULL ELSE CAST(tmax AS DOUBLE) END AS tmax,
         CASE WHEN tmin IS NULL OR tmin = -9999 THEN NULL ELSE CAST(tmin AS DOUBLE) END AS tmin
  FROM current_rows
)"""

TMID_CTE = SENTINEL_CTE + """,
with_tmid AS (SELECT *, (tmax + tmin) / 2 AS tmid FROM sentinel)"""

FAHRENHEIT_CTE = TMID_CTE + """,
fahrenheit AS (
  SELECT station_id, obs_date, tmax / 10 * 9 / 5 + 32 AS tmax, tmin / 10 * 9 / 5 + 32 AS tmin,
         tmid / 10 * 9 / 5 + 32 AS tmid
  FROM with_tmid
)"""

SERIES_CTE = FAHRENHEIT_CTE + """,
series AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         CAST(day(obs_date) AS INTEGER) AS day, CAST(dayofyear(obs_date) AS INTEGER) AS doy, tmax, tmin, tmid
  FROM fahrenheit
)"""

MONTHLY_BODY = """
monthly AS (
  SELECT station_id, year, month, count(*) AS n_rows, count(tmax) AS n_tmax, count(tmin) AS n_tmin,
         count(tmid) AS n_tmid,
         count(DISTINCT CASE WHEN tmax IS NOT NULL AND tmin IS NOT NULL AND tmid IS NOT NULL THEN day END)
           AS n_valid_days
  FROM series GROUP BY station_id, year, month
)"""

PROFILE_BODY = """
profile AS (
  SELECT station_id, year, count(*) AS n_months, min(n_tmax) AS min_tmax_days,
         min(n_valid_days) AS min_valid_days,
         year = max(year) OVER (PARTITION BY station_id) AS is_latest
  FROM monthly GROUP BY station_id, year
)"""

MONTHLY_CTE = SERIES_CTE + "," + MONTHLY_BODY
PROFILE_CTE = MONTHLY_CTE + "," + PROFILE_BODY

# The station files' data lines, each bound by its own file's header, and their daily series.
STATION_FILES_CTE = """
file_fields AS (
  SELECT file_name, line_no, regexp_extract_all(',' || line, ',\\s*("(?:[^"]|"")*"|[^,"]*)', 1) AS fields
  FROM (SELECT DISTINCT file_name, line_no, line FROM station_files)
),
file_headers AS (
  SELECT file_name, list_transform(fields, lambda x: upper(trim(replace(x, '"', '')))) AS names
  FROM file_fields WHERE line_no = 1
),
file_texts AS (
  SELECT f.file_name, f.line_no, trim(replace(fields[list_position(names, 'DATE')], '"', '')) AS date_text,
         trim(replace(fields[list_position(names, 'TMAX')], '"', '')) AS tmax_text,
         trim(replace(fields[list_position(names, 'TMIN')], '"', '')) AS tmin_text
  FROM file_fields f JOIN file_headers h ON h.file_name = f.file_name WHERE f.line_no > 1
),
file_rows AS (
  SELECT file_name, line_no, replace(file_name, '.csv', '') AS station_id, TRY_CAST(date_text AS DATE) AS obs_date,
         TRY_CAST(tmax_text AS DOUBLE) AS tmax, TRY_CAST(tmin_text AS DOUBLE) AS tmin
  FROM file_texts
),
file_series AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         CAST(day(obs_date) AS INTEGER) AS day, CAST(dayofyear(obs_date) AS INTEGER) AS doy,
         nullif(tmax, -9999) / 10 * 9 / 5 + 32 AS tmax, nullif(tmin, -9999) / 10 * 9 / 5 + 32 AS tmin,
         (nullif(tmax, -9999) + nullif(tmin, -9999)) / 2 / 10 * 9 / 5 + 32 AS tmid
  FROM file_rows WHERE obs_date IS NOT NULL
)"""


def profile_of(series: str) -> str:
    """CTEs ending in ``profile``, the station-years of a series."""
    return MONTHLY_BODY.replace("FROM series", f"FROM {series}") + "," + PROFILE_BODY


KEPT_CTE = PROFILE_CTE + """,
kept AS (
  SELECT station_id, year, (n_months = 12 AND min_tmax_days >= 15) AS complete, is_latest
  FROM profile WHERE (n_months = 12 AND min_tmax_days >= 15) OR is_latest
)"""

VERDICT_CTE = KEPT_CTE + f""",
verdict AS (
  SELECT station_id, earliest_year, latest_year, n_years, n_trend_years, n_base_years,
         n_years > 5 AS recent_ok, n_trend_years > 25 AS trend_ok, n_base_years > 30 AS baseline_ok,
         n_years > 5 AND n_trend_years > 25 AND n_base_years > 30 AS qualifies
  FROM (
    SELECT station_id, CAST(min(year) AS INTEGER) AS earliest_year, CAST(max(year) AS INTEGER) AS latest_year,
           count(*) AS n_years,
           count(*) FILTER (WHERE year >= {AS_OF_YEAR} - 25) AS n_trend_years,
           count(*) FILTER (WHERE year BETWEEN 1900 AND 1955) AS n_base_years
    FROM kept GROUP BY station_id
  )
)"""

DOCUMENTED_VERDICT_CTE = PROFILE_CTE + f""",
kept_documented AS (
  SELECT station_id, year FROM profile WHERE (n_months = 12 AND min_valid_days >= 15) OR is_latest
),
verdict_documented AS (
  SELECT station_id, earliest_year, latest_year, n_years, n_trend_years, n_base_years,
         n_recent >= 5 AS recent_ok, n_trend_years >= 25 AS trend_ok, n_base_years >= 30 AS baseline_ok,
         n_recent >= 5 AND n_trend_years >= 25 AND n_base_years >= 30 AS qualifies
  FROM (
    SELECT station_id, CAST(min(year) AS INTEGER) AS earliest_year, CAST(max(year) AS INTEGER) AS latest_year,
           count(*) AS n_years,
           count(*) FILTER (WHERE year BETWEEN {AS_OF_YEAR} - 30 AND {AS_OF_YEAR} - 1) AS n_trend_years,
           count(*) FILTER (WHERE year BETWEEN 1900 AND 1955) AS n_base_years,
           count(*) FILTER (WHERE year BETWEEN {AS_OF_YEAR} - 5 AND {AS_OF_YEAR} - 1) AS n_recent
    FROM kept_documented GROUP BY station_id
  )
)"""

MERGE_DAILY_DELIVERIES_SQL = "WITH" + CURRENT_CTE + " SELECT * FROM current_rows"

VALIDATE_DAILY_ROWS_SQL = "WITH" + STATIONS_CTE + f"""
SELECT DISTINCT batch_id, line_no, station_id, obs_date, reason FROM (
  SELECT batch_id, line_no, station_id, obs_date, 'unknown_station' AS reason FROM daily_rows
  WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
  UNION ALL
  SELECT batch_id, line_no, station_id, obs_date, 'bad_date' FROM daily_rows WHERE NOT coalesce({VALID_DATE}, false)
)"""

NULL_SENTINELS_SQL = "WITH" + SENTINEL_CTE + " SELECT * FROM sentinel"

DERIVE_TMID_SQL = "WITH" + TMID_CTE + " SELECT * FROM with_tmid"

CONVERT_UNITS_SQL = "WITH" + FAHRENHEIT_CTE + " SELECT * FROM fahrenheit"

CALENDAR_PARTS_SQL = "WITH" + SERIES_CTE + " SELECT * FROM series"

MONTHLY_VALID_COUNTS_SQL = "WITH" + MONTHLY_CTE + """
SELECT station_id, year, month, n_rows, n_tmax, n_tmin, n_tmid FROM monthly"""

YEARLY_COMPLETENESS_SQL = "WITH" + PROFILE_CTE + """
SELECT station_id, year, n_months, min_tmax_days, (n_months = 12 AND min_tmax_days >= 15) AS complete
FROM profile"""

YEARLY_COMPLETENESS_DOCUMENTED_SQL = "WITH" + PROFILE_CTE + """
SELECT station_id, year, n_months, min_valid_days, (n_months = 12 AND min_valid_days >= 15) AS complete
FROM profile"""

KEPT_YEARS_SQL = "WITH" + KEPT_CTE + " SELECT * FROM kept"

FILTER_COMPLETE_YEARS_SQL = "WITH" + KEPT_CTE + """
SELECT s.* FROM series s WHERE EXISTS (SELECT 1 FROM kept k WHERE k.station_id = s.station_id AND k.year = s.year)"""

CLEAN_DAILY_SQL = FILTER_COMPLETE_YEARS_SQL

DROPPED_YEARS_AUDIT_SQL = "WITH" + PROFILE_CTE + """,
dropped AS (
  SELECT * FROM profile WHERE NOT (n_months = 12 AND min_tmax_days >= 15) AND NOT is_latest
)
SELECT station_id, year, 'missing_months' AS reason, CAST(NULL AS INTEGER) AS month, n_months AS count
FROM dropped WHERE n_months < 12
UNION ALL
SELECT m.station_id, m.year, 'short_month', m.month, m.n_tmax
FROM monthly m JOIN dropped d ON m.station_id = d.station_id AND m.year = d.year
WHERE d.n_months = 12 AND m.n_tmax < 15"""

STATION_VERDICT_SQL = "WITH" + VERDICT_CTE + " SELECT * FROM verdict"

STATION_VERDICT_DOCUMENTED_SQL = "WITH" + DOCUMENTED_VERDICT_CTE + " SELECT * FROM verdict_documented"

RECORD_SUMMARY_SQL = "WITH" + VERDICT_CTE + " SELECT station_id, earliest_year, latest_year, n_years FROM verdict"

GATE_RECENT_SQL = "WITH" + VERDICT_CTE + " SELECT station_id, n_years, recent_ok FROM verdict"

GATE_TREND_SQL = "WITH" + VERDICT_CTE + " SELECT station_id, n_trend_years, trend_ok FROM verdict"

GATE_BASELINE_SQL = "WITH" + VERDICT_CTE + " SELECT station_id, n_base_years, baseline_ok FROM verdict"

GATE_FAILURE_BREAKDOWN_SQL = "WITH" + VERDICT_CTE + """
SELECT recent_ok, trend_ok, baseline_ok, count(*) AS n_stations FROM verdict GROUP BY ALL"""

ORPHAN_OBSERVATIONS_SQL = "WITH" + STATIONS_CTE + "," + CURRENT_CTE + """
SELECT station_id, count(*) AS n_days, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM current_rows
WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY station_id"""

INVENTORY_VS_OBSERVED_SQL = "WITH" + CATALOG_CTE + "," + CURRENT_CTE + """
SELECT c.station_id, c.catalog_first_year, c.catalog_last_year, o.observed_first_year, o.observed_last_year
FROM (SELECT station_id, min(first_year) AS catalog_first_year, max(last_year) AS catalog_last_year
      FROM catalog GROUP BY station_id) c
JOIN (SELECT station_id,
             CAST(min(year(obs_date)) FILTER (WHERE tmax IS NOT NULL AND tmax <> -9999) AS INTEGER)
               AS observed_first_year,
             CAST(max(year(obs_date)) FILTER (WHERE tmax IS NOT NULL AND tmax <> -9999) AS INTEGER)
               AS observed_last_year
      FROM current_rows GROUP BY station_id) o
  ON c.station_id = o.station_id"""

DELIVERIES_CTE = """
deliveries AS (SELECT DISTINCT * FROM daily_rows)"""

LATE_ROWS_REPORT_SQL = "WITH" + DELIVERIES_CTE + f""",
recent AS (
  SELECT station_id,
         date_diff('day', CAST(obs_date AS DATE), CAST(timezone('UTC', loaded_at) AS DATE)) AS lag
  FROM deliveries WHERE {VALID_DATE} AND TRY_CAST(obs_date AS DATE) >= DATE '2026-01-01'
)
SELECT station_id, count(*) AS n_deliveries, count(*) FILTER (WHERE lag > 7) AS n_late,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM recent GROUP BY station_id"""

DELIVERY_REVISIONS_SQL = "WITH" + DELIVERIES_CTE + "," + CURRENT_CTE + f""",
versions AS (
  SELECT station_id, CAST(obs_date AS DATE) AS obs_date,
         count(DISTINCT {{'a': tmax, 'b': tmin, 'c': tavg, 'd': prcp, 'e': snow}}) AS n_versions,
         count(*) AS n_deliveries, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
         arg_min_null(tmax, (loaded_at, batch_id, line_no)) AS first_tmax
  FROM deliveries WHERE {VALID_DATE}
  GROUP BY station_id, CAST(obs_date AS DATE)
)
SELECT v.station_id, v.obs_date, v.n_versions, v.n_deliveries, v.first_loaded_at, v.last_loaded_at,
       v.first_tmax, c.tmax AS final_tmax
FROM versions v JOIN current_rows c ON v.station_id = c.station_id AND v.obs_date = c.obs_date
WHERE v.n_versions >= 2"""

REPLAYED_BATCHES_SQL = """
WITH copies AS (
  SELECT batch_id, loaded_at, count(*) AS n FROM daily_rows
  GROUP BY station_id, obs_date, tmax, tmin, tavg, prcp, snow, tmax_attributes, tmin_attributes,
           batch_id, line_no, loaded_at
)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, max(loaded_at) AS loaded_at
FROM copies GROUP BY batch_id HAVING max(n) >= 2"""

SCAN_DAILY_SQL = "WITH" + STATION_FILES_CTE + " SELECT station_id, obs_date, tmax, tmin FROM file_rows"

CLEAN_STATION_FILES_SQL = "WITH" + STATION_FILES_CTE + "," + profile_of("file_series") + """
SELECT s.* FROM file_series s JOIN profile p ON p.station_id = s.station_id AND p.year = s.year
WHERE (p.n_months = 12 AND p.min_tmax_days >= 15) OR p.is_latest"""
