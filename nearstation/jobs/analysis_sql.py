"""Reference SQL (DuckDB dialect) for the analysis jobs.

Gaps are found on a full calendar of each station's span, and means on the
daily rows themselves, unlike in the jobs.
"""

from nearstation.jobs.catalog_sql import AS_OF_YEAR, CATALOG_CTE
from nearstation.jobs.daily_sql import CURRENT_CTE, FAHRENHEIT_CTE, KEPT_CTE, VALID_DATE, VERDICT_CTE
from nearstation.jobs.search_sql import REQUESTS_CTE, SEARCH_CTE

STATION_SERIES_GAPS_SQL = "WITH" + CURRENT_CTE + """,
spans AS (
  SELECT station_id, date_trunc('year', min(obs_date)) AS first_day, max(obs_date) AS last_day
  FROM current_rows GROUP BY station_id
),
days AS (
  SELECT s.station_id, CAST(d.day AS DATE) AS day, c.obs_date IS NOT NULL AS has_record,
         coalesce(c.tmax <> -9999, false) AS valid
  FROM (SELECT station_id, unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS day
        FROM spans) d
  JOIN spans s ON s.station_id = d.station_id
  LEFT JOIN current_rows c ON c.station_id = d.station_id AND c.obs_date = CAST(d.day AS DATE)
),
months AS (
  SELECT station_id, date_trunc('month', day) AS month, count(*) FILTER (WHERE valid) AS n_valid,
         count(*) FILTER (WHERE has_record) AS n_records
  FROM days GROUP BY ALL
),
missing_days AS (
  SELECT station_id, day, has_record,
         CAST(day - DATE '1800-01-01' AS BIGINT) - row_number() OVER (PARTITION BY station_id ORDER BY day) AS run
  FROM days WHERE NOT valid
),
day_runs AS (
  SELECT station_id, min(day) AS start_date, max(day) AS end_date, count(*) AS length,
         count(*) FILTER (WHERE NOT has_record) AS n_no_record
  FROM missing_days GROUP BY station_id, run
),
missing_months AS (
  SELECT station_id, month, year(month) * 12 + month(month)
         - row_number() OVER (PARTITION BY station_id ORDER BY month) AS run
  FROM months WHERE n_records = 0
)
SELECT r.station_id, 'day' AS unit, r.start_date, r.end_date, r.length, r.n_no_record,
       count(*) FILTER (WHERE m.n_valid < 15) AS n_short_months
FROM day_runs r
JOIN months m ON m.station_id = r.station_id AND m.month BETWEEN date_trunc('month', r.start_date) AND r.end_date
GROUP BY ALL
UNION ALL
SELECT station_id, 'month', CAST(min(month) AS DATE), CAST(max(month) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE), count(*),
       CAST(sum(day(last_day(month))) AS BIGINT), count(*)
FROM missing_months GROUP BY station_id, run"""

# Yearly means of years with rows in all twelve months.
YEARLY_CTE = """
yearly AS (
  SELECT s.station_id, s.year, p.min_tmax_days, avg(s.tmax) AS mean_tmax, avg(s.tmin) AS mean_tmin, avg(s.tmid) AS mean_tmid
  FROM series s JOIN profile p ON p.station_id = s.station_id AND p.year = s.year AND p.n_months = 12
  GROUP BY ALL
)"""

ANNUAL_ANOMALIES_SQL = "WITH" + KEPT_CTE + "," + YEARLY_CTE + """,
bases AS (
  SELECT station_id, avg(mean_tmid) AS base_tmid, count(mean_tmid) AS n_base_years
  FROM yearly WHERE min_tmax_days >= 15 AND year BETWEEN 1900 AND 1955 GROUP BY station_id
)
SELECT y.station_id, y.year, mean_tmax, mean_tmin, mean_tmid, base_tmid, coalesce(n_base_years, 0) AS n_base_years,
       mean_tmid - base_tmid AS anomaly
FROM yearly y LEFT JOIN bases b ON b.station_id = y.station_id WHERE min_tmax_days >= 15"""

LOCATION_TRENDS_SQL = "WITH" + SEARCH_CTE + "," + YEARLY_CTE + f""",
trends AS (
  SELECT r.request_id,
         avg(y.mean_tmid) FILTER (WHERE y.year BETWEEN r.first_year AND r.last_base_year) AS base_mean,
         avg(y.mean_tmid) FILTER (WHERE y.year BETWEEN {AS_OF_YEAR} - 30 AND {AS_OF_YEAR} - 1) AS recent_mean,
         count(y.mean_tmid) FILTER (WHERE y.year BETWEEN {AS_OF_YEAR} - 30 AND {AS_OF_YEAR} - 1) AS n_recent_years,
         regr_slope(y.mean_tmid, y.year) FILTER (WHERE y.year BETWEEN {AS_OF_YEAR} - 30 AND {AS_OF_YEAR} - 1) AS slope
  FROM winners w JOIN requests r ON r.request_id = w.request_id
  JOIN yearly y ON y.station_id = w.station_id AND y.min_tmax_days >= r.min_days
  GROUP BY r.request_id
)
SELECT r.request_id, w.station_id, w.miles_from_ref, t.base_mean, t.recent_mean,
       CASE WHEN w.station_id IS NOT NULL THEN coalesce(t.n_recent_years, 0) END AS n_recent_years,
       t.recent_mean - t.base_mean AS change, CASE WHEN t.n_recent_years >= 2 THEN 10 * t.slope END AS trend_per_decade
FROM requests r LEFT JOIN winners w ON w.request_id = r.request_id LEFT JOIN trends t ON t.request_id = r.request_id"""

GRIDDED_ANOMALIES_SQL = "WITH" + CATALOG_CTE + "," + VERDICT_CTE + """,
means AS (
  SELECT s.station_id, s.year, s.month, avg(s.tmid) AS mean
  FROM series s JOIN kept k ON k.station_id = s.station_id AND k.year = s.year
  WHERE s.station_id IN (SELECT station_id FROM verdict WHERE baseline_ok)
  GROUP BY ALL HAVING count(s.tmid) >= 15
),
normals AS (SELECT station_id, month, avg(mean) AS normal FROM means WHERE year BETWEEN 1900 AND 1955 GROUP BY ALL),
cells AS (
  SELECT DISTINCT station_id, floor(latitude / 5) * 5 AS cell_latitude, floor(longitude / 5) * 5 AS cell_longitude FROM catalog
)
SELECT cell_latitude, cell_longitude, m.year, m.month, count(*) AS n_stations, avg(mean - normal) AS anomaly
FROM means m JOIN normals n ON n.station_id = m.station_id AND n.month = m.month JOIN cells c ON c.station_id = m.station_id
GROUP BY ALL"""

STATION_ALMANAC_SQL = "WITH" + KEPT_CTE + """,
clean AS (SELECT s.* FROM series s JOIN kept k ON k.station_id = s.station_id AND k.year = s.year),
days AS (
  SELECT station_id, month, day, avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin, max(tmax) AS record_high, min(tmin) AS record_low
  FROM clean GROUP BY ALL HAVING count(tmax) + count(tmin) > 0
)
SELECT d.station_id, d.month, d.day, d.mean_tmax, d.mean_tmin, d.record_high,
       min(c.year) FILTER (WHERE c.tmax = d.record_high) AS record_high_year, d.record_low,
       min(c.year) FILTER (WHERE c.tmin = d.record_low) AS record_low_year
FROM days d JOIN clean c ON c.station_id = d.station_id AND c.month = d.month AND c.day = d.day GROUP BY ALL"""

SEARCH_RADIUS_REPORT_SQL = "WITH" + CATALOG_CTE + "," + REQUESTS_CTE + f""",
searchable AS (
  SELECT station_id, name, latitude, longitude, min(first_year) AS first_year
  FROM catalog WHERE last_year >= {AS_OF_YEAR} - 1 GROUP BY ALL
),
counts AS (
  SELECT r.request_id, d.radius_deg, count(s.station_id) AS n_eligible
  FROM requests r CROSS JOIN (SELECT unnest([0.5, 1.0, 2.0, 3.0, 6.0])::DOUBLE AS radius_deg) d
  LEFT JOIN searchable s
    ON abs(s.latitude - r.ref_latitude) < d.radius_deg AND abs(s.longitude - r.ref_longitude) < d.radius_deg
   AND s.first_year <= r.first_year AND r.ref_latitude BETWEEN -90 AND 90 AND r.ref_longitude BETWEEN -180 AND 180
  GROUP BY ALL
)
SELECT request_id, radius_deg, n_eligible, least(n_eligible, 50) AS n_candidates FROM counts"""


# Limits are found by comparing every baseline reading with the calendar days of three years.
HEAT_WAVES_SQL = "WITH" + VERDICT_CTE + """,
clean AS (
  SELECT s.station_id, s.year, make_date(s.year, s.month, s.day) AS date, s.tmax
  FROM series s JOIN kept k ON k.station_id = s.station_id AND k.year = s.year
  WHERE s.tmax IS NOT NULL AND s.station_id IN (SELECT station_id FROM verdict WHERE baseline_ok)
),
calendar AS (SELECT CAST(unnest(generate_series(TIMESTAMP '1899-01-01', TIMESTAMP '1956-12-31', INTERVAL 1 DAY)) AS DATE) AS centre),
limits AS (
  SELECT station_id, month(centre) AS month, day(centre) AS day, quantile_disc(tmax, 0.9) AS max_usual
  FROM clean JOIN calendar ON centre BETWEEN date - 7 AND date + 7
  WHERE year BETWEEN 1900 AND 1955 AND NOT (month(centre) = 2 AND day(centre) = 29) GROUP BY ALL
),
hot AS (
  SELECT c.station_id, date, tmax, tmax - max_usual AS excess,
         date - CAST(row_number() OVER (PARTITION BY c.station_id ORDER BY date) AS INTEGER) AS run
  FROM clean c JOIN limits l ON l.station_id = c.station_id AND l.month = month(date)
   AND l.day = CASE WHEN month(date) = 2 THEN least(day(date), 28) ELSE day(date) END
  WHERE tmax > max_usual
)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, count(*) AS length, max(tmax) AS max_tmax, avg(excess) AS mean_excess
FROM hot GROUP BY station_id, run HAVING count(*) >= 3"""

SUSPECT_READINGS_SQL = f"""WITH latest AS (
  SELECT *, CAST(obs_date AS DATE) AS date FROM daily_rows WHERE {VALID_DATE}
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1
),
readings AS (
  SELECT station_id, date, 'TMAX' AS element, tmax AS value, tmax_attributes AS attributes, tmin AS other, 1 AS side FROM latest
  UNION ALL SELECT station_id, date, 'TMIN', tmin, tmin_attributes, tmax, -1 FROM latest
),
judged AS (
  SELECT *, coalesce(trim(split_part(attributes, ',', 2)) <> '', false) AS flagged,
         coalesce(other <> -9999 AND side * value < side * other, false) AS crossed,
         row_number() OVER (PARTITION BY station_id, element ORDER BY date)
         - row_number() OVER (PARTITION BY station_id, element, value ORDER BY date) AS run,
         coalesce(abs(value - avg(value) OVER m) > 5 * stddev_samp(value) OVER m, false) AS outlier
  FROM readings WHERE value <> -9999 WINDOW m AS (PARTITION BY station_id, element, month(date))
),
faults AS (SELECT *, count(*) OVER (PARTITION BY station_id, element, value, run) >= 20 AS stuck FROM judged)
SELECT station_id, date AS obs_date, element, value, flagged, crossed, stuck, outlier
FROM faults WHERE flagged OR crossed OR stuck OR outlier"""

YEAR_SO_FAR_SQL = "WITH" + KEPT_CTE + """,
clean AS (SELECT s.* FROM series s JOIN kept k ON k.station_id = s.station_id AND k.year = s.year),
ends AS (
  SELECT station_id, year AS latest_year, max(make_date(year, month, day)) FILTER (WHERE tmid IS NOT NULL) AS until_date
  FROM clean GROUP BY station_id, year QUALIFY year = max(year) OVER (PARTITION BY station_id)
),
years AS (
  SELECT c.station_id, c.year, latest_year, until_date, count(*) AS n_days, avg(tmid) AS mean_tmid
  FROM clean c JOIN ends e ON e.station_id = c.station_id
  WHERE tmid IS NOT NULL AND (month < month(until_date) OR month = month(until_date) AND day <= day(until_date)) GROUP BY ALL
)
SELECT station_id, year, until_date, n_days, mean_tmid,
       1 + (SELECT count(*) FROM years o WHERE o.station_id = y.station_id AND o.mean_tmid >= y.mean_tmid + 1e-9) AS warm_rank,
       mean_tmid - avg(mean_tmid) FILTER (WHERE year < latest_year) OVER (PARTITION BY station_id) AS departure
FROM years y"""


# Every station is held against every other one.
NEIGHBOURS_CTE = CATALOG_CTE + """,
places AS (SELECT DISTINCT station_id, radians(latitude) AS phi, radians(longitude) AS theta FROM catalog),
neighbours AS (
  SELECT a.station_id, b.station_id AS neighbour_id,
         min(2 * asin(sqrt(least(1, sin((b.phi - a.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((b.theta - a.theta) / 2) ** 2))) * 3956) AS miles
  FROM places a JOIN places b ON a.station_id <> b.station_id GROUP BY ALL HAVING miles <= 100
)"""

FILL_MISSING_DAYS_SQL = "WITH" + NEIGHBOURS_CTE + "," + FAHRENHEIT_CTE + """,
readings AS (SELECT station_id, obs_date, tmid FROM fahrenheit WHERE tmid IS NOT NULL),
spans AS (SELECT station_id, min(obs_date) AS first_date, max(obs_date) AS last_date FROM readings GROUP BY station_id),
dates AS (
  SELECT station_id, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS obs_date FROM spans
),
offsets AS (
  SELECT n.station_id, n.neighbour_id, n.miles, month(a.obs_date) AS month, avg(a.tmid - b.tmid) AS difference
  FROM neighbours n JOIN readings a ON a.station_id = n.station_id
  JOIN readings b ON b.station_id = n.neighbour_id AND b.obs_date = a.obs_date
  GROUP BY ALL HAVING count(*) >= 15
),
gaps AS (SELECT * FROM dates ANTI JOIN readings USING (station_id, obs_date)),
estimates AS (
  SELECT g.station_id, g.obs_date, r.tmid + o.difference AS tmid, o.neighbour_id AS source_id
  FROM gaps g JOIN offsets o ON o.station_id = g.station_id AND o.month = month(g.obs_date)
  JOIN readings r ON r.station_id = o.neighbour_id AND r.obs_date = g.obs_date
  QUALIFY row_number() OVER (PARTITION BY g.station_id, g.obs_date ORDER BY round(o.miles, 6), o.neighbour_id) = 1
)
SELECT station_id, obs_date, tmid, station_id AS source_id FROM readings
UNION ALL SELECT g.station_id, g.obs_date, e.tmid, e.source_id FROM gaps g LEFT JOIN estimates e USING (station_id, obs_date)"""

STATION_SHIFTS_SQL = "WITH" + NEIGHBOURS_CTE + "," + KEPT_CTE + "," + YEARLY_CTE + """,
differences AS (
  SELECT n.station_id, n.neighbour_id, a.year, a.mean_tmid - b.mean_tmid AS d
  FROM neighbours n JOIN yearly a ON a.station_id = n.station_id
  JOIN yearly b ON b.station_id = n.neighbour_id AND b.year = a.year
  WHERE a.min_tmax_days >= 15 AND b.min_tmax_days >= 15 AND d IS NOT NULL
),
pairs AS (
  SELECT station_id, neighbour_id, count(*) AS n_years, avg(d) AS mean, stddev_samp(d) AS sd, max(d) - min(d) AS spread
  FROM differences GROUP BY ALL HAVING count(*) >= 10
),
splits AS (
  SELECT p.station_id, p.neighbour_id, s.year, avg(d.d) FILTER (WHERE d.year >= s.year) - avg(d.d) FILTER (WHERE d.year < s.year) AS shift,
         count(*) FILTER (WHERE d.year < s.year) * (avg((d.d - mean) / sd) FILTER (WHERE d.year < s.year)) ** 2
         + count(*) FILTER (WHERE d.year >= s.year) * (avg((d.d - mean) / sd) FILTER (WHERE d.year >= s.year)) ** 2 AS t
  FROM pairs p JOIN differences s USING (station_id, neighbour_id) JOIN differences d USING (station_id, neighbour_id)
  WHERE spread >= 1e-9 GROUP BY ALL HAVING t IS NOT NULL
),
rated AS (SELECT *, max(t) OVER (PARTITION BY station_id, neighbour_id) AS statistic FROM splits),
best AS (
  SELECT * FROM rated
  QUALIFY row_number() OVER (PARTITION BY station_id, neighbour_id ORDER BY t < statistic - 1e-9, year) = 1
)
SELECT station_id, neighbour_id, n_years, year AS break_year, statistic, shift
FROM pairs LEFT JOIN best USING (station_id, neighbour_id)"""
