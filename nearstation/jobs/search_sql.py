"""Reference SQL (DuckDB dialect) for the search jobs.

The box test is written as a plain pairwise join and each candidate is
judged under its own request's thresholds, independently of how the jobs
share that work.
"""

from nearstation.jobs.catalog_sql import AS_OF_YEAR, CATALOG_CTE
from nearstation.jobs.daily_sql import PROFILE_CTE

REQUESTS_CTE = """
requests AS (
  SELECT request_id, ref_latitude, ref_longitude,
         coalesce(CAST(radius_deg AS DOUBLE), 3.0) AS radius_deg,
         coalesce(first_year, 1900) AS first_year, coalesce(min_days, 15) AS min_days,
         coalesce(recent_years, 5) AS recent_years, least(coalesce(trend_years, 25), 30) AS trend_years,
         coalesce(last_base_year, 1955) AS last_base_year, coalesce(base_years, 30) AS base_years,
         coalesce(ref_latitude IS NOT NULL AND ref_longitude IS NOT NULL
                  AND NOT isnan(ref_latitude) AND NOT isnan(ref_longitude)
                  AND ref_latitude BETWEEN -90 AND 90 AND ref_longitude BETWEEN -180 AND 180
                  AND coalesce(radius_deg, 3.0) > 0 AND NOT isnan(coalesce(radius_deg, 3.0)), false) AS valid
  FROM search_requests
)"""

HAVERSINE = """2 * asin(sqrt(CASE WHEN hav > 1 THEN 1 ELSE hav END)) * 3956"""
HAV_TERM = """pow(sin((radians(latitude) - radians(ref_latitude)) / 2), 2)
  + cos(radians(ref_latitude)) * cos(radians(latitude))
  * pow(sin((radians(longitude) - radians(ref_longitude)) / 2), 2)"""

PAIRS_CTE = CATALOG_CTE + "," + REQUESTS_CTE + f""",
box AS (
  SELECT DISTINCT r.request_id, c.station_id, c.name, c.latitude, c.longitude
  FROM requests r
  JOIN (SELECT DISTINCT station_id, name, latitude, longitude FROM catalog) c
    ON abs(c.latitude - r.ref_latitude) < r.radius_deg AND abs(c.longitude - r.ref_longitude) < r.radius_deg
  WHERE r.valid
),
pairs AS (
  SELECT DISTINCT r.request_id, c.station_id, c.name, c.latitude, c.longitude, r.ref_latitude, r.ref_longitude
  FROM requests r
  JOIN (SELECT DISTINCT station_id, name, latitude, longitude, first_year, last_year FROM catalog) c
    ON abs(c.latitude - r.ref_latitude) < r.radius_deg AND abs(c.longitude - r.ref_longitude) < r.radius_deg
   AND c.last_year >= {AS_OF_YEAR} - 1 AND c.first_year <= r.first_year
  WHERE r.valid
),
distances AS (
  SELECT request_id, station_id, name, latitude, longitude, {HAVERSINE} AS miles_from_ref
  FROM (SELECT *, {HAV_TERM} AS hav FROM pairs)
),
candidates AS (
  SELECT * FROM (
    SELECT request_id,
           CAST(row_number() OVER (PARTITION BY request_id
                                   ORDER BY round(miles_from_ref, 6), station_id, latitude, longitude) AS INTEGER)
             AS rank,
           station_id, name, latitude, longitude, miles_from_ref
    FROM distances
  ) WHERE rank <= 50
)"""

JUDGE_CTE = f"""
judged AS (
  SELECT request_id, rank, station_id, name, latitude, longitude, miles_from_ref, has_data,
         earliest_year, latest_year, n_years,
         CASE WHEN has_data THEN n_years > recent_years END AS recent_ok,
         CASE WHEN has_data THEN n_trend_years > trend_years END AS trend_ok,
         CASE WHEN has_data THEN n_base_years > base_years END AS baseline_ok,
         CASE WHEN has_data THEN n_years > recent_years AND n_trend_years > trend_years
                                 AND n_base_years > base_years END AS qualifies
  FROM (
    SELECT c.request_id, c.rank, c.station_id, c.name, c.latitude, c.longitude, c.miles_from_ref,
           r.recent_years, r.trend_years, r.base_years,
           count(k.year) > 0 AS has_data,
           CAST(min(k.year) AS INTEGER) AS earliest_year, CAST(max(k.year) AS INTEGER) AS latest_year,
           count(k.year) AS n_years,
           count(k.year) FILTER (WHERE k.year >= {AS_OF_YEAR} - r.trend_years) AS n_trend_years,
           count(k.year) FILTER (WHERE k.year BETWEEN r.first_year AND r.last_base_year) AS n_base_years
    FROM candidates c
    JOIN requests r ON r.request_id = c.request_id
    LEFT JOIN profile k
      ON k.station_id = c.station_id AND ((k.n_months = 12 AND k.min_tmax_days >= r.min_days) OR k.is_latest)
    GROUP BY ALL
  )
),
winners AS (
  SELECT * FROM judged WHERE qualifies QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rank) = 1
),
summary AS (
  SELECT r.request_id,
         coalesce((SELECT count(*) FROM pairs p WHERE p.request_id = r.request_id), 0) AS n_eligible,
         coalesce((SELECT count(*) FROM candidates c WHERE c.request_id = r.request_id), 0) AS n_candidates,
         w.rank AS win_rank
  FROM requests r LEFT JOIN winners w ON w.request_id = r.request_id
),
information AS (
  SELECT r.request_id, w.name, w.station_id, w.earliest_year, w.latest_year, w.n_years, w.latitude, w.longitude,
         r.ref_latitude, r.ref_longitude, w.miles_from_ref,
         CASE WHEN s.n_candidates = 0 THEN 'no_candidates' WHEN s.win_rank IS NOT NULL THEN 'found'
              ELSE 'none_qualified' END AS outcome
  FROM requests r LEFT JOIN winners w ON w.request_id = r.request_id
  JOIN summary s ON s.request_id = r.request_id
)"""

SEARCH_CTE = PAIRS_CTE + "," + PROFILE_CTE + "," + JUDGE_CTE

BUILD_REQUESTS_SQL = "WITH" + REQUESTS_CTE + " SELECT * FROM requests"

FILTER_BOUNDING_BOX_SQL = "WITH" + PAIRS_CTE + " SELECT * FROM box"

JOIN_POINTS_IN_BOX_SQL = "WITH" + PAIRS_CTE + """
SELECT request_id, station_id, name, latitude, longitude FROM pairs"""

PAIR_DISTANCES_SQL = "WITH" + PAIRS_CTE + " SELECT * FROM distances"

NEAREST_STATIONS_SQL = "WITH" + PAIRS_CTE + " SELECT * FROM candidates"

CLOSEST_WITH_REFERENCE_SQL = "WITH" + PAIRS_CTE + """
SELECT r.request_id, 0 AS rank, 'REFPT' AS station_id, 'Reference Location' AS name,
       CASE WHEN h.request_id IS NOT NULL THEN r.ref_latitude END AS latitude,
       CASE WHEN h.request_id IS NOT NULL THEN r.ref_longitude END AS longitude,
       CASE WHEN h.request_id IS NOT NULL THEN 0.0 END AS miles_from_ref
FROM requests r LEFT JOIN (SELECT DISTINCT request_id FROM candidates) h ON h.request_id = r.request_id
UNION ALL
SELECT * FROM candidates"""

FIRST_QUALIFYING_SQL = "WITH" + SEARCH_CTE + """
SELECT request_id, rank, station_id, name, latitude, longitude, miles_from_ref FROM winners"""

FIND_MISSING_STATIONS_SQL = "WITH" + SEARCH_CTE + """
SELECT c.request_id, c.rank, c.station_id FROM candidates c
WHERE c.station_id NOT IN (SELECT station_id FROM current_rows)"""

SEARCH_SUMMARY_SQL = "WITH" + SEARCH_CTE + """
SELECT request_id, n_eligible, n_candidates, coalesce(CAST(win_rank AS BIGINT), n_candidates) AS n_checked,
       CASE WHEN n_candidates = 0 THEN 'no_candidates' WHEN win_rank IS NOT NULL THEN 'found'
            ELSE 'none_qualified' END AS outcome
FROM summary"""

CANDIDATE_AUDIT_SQL = "WITH" + SEARCH_CTE + """
SELECT j.request_id, j.rank, j.station_id, j.miles_from_ref,
       CASE WHEN j.rank = w.rank THEN 'accepted' WHEN NOT j.has_data THEN 'no_data' ELSE 'rejected' END AS status,
       j.recent_ok, j.trend_ok, j.baseline_ok
FROM judged j LEFT JOIN winners w ON w.request_id = j.request_id
WHERE w.rank IS NULL OR j.rank <= w.rank"""

STATION_INFORMATION_SQL = "WITH" + SEARCH_CTE + """
SELECT request_id, name, station_id, earliest_year, latest_year, n_years, latitude, longitude,
       ref_latitude, ref_longitude, miles_from_ref FROM information"""

LOAD_NEAREST_SQL = "WITH" + SEARCH_CTE + """
SELECT request_id, outcome, station_id, name, earliest_year, latest_year, n_years, latitude, longitude,
       ref_latitude, ref_longitude, miles_from_ref FROM information"""

SELECTED_SERIES_SQL = "WITH" + SEARCH_CTE + """
SELECT w.request_id, s.station_id, s.year, s.month, s.day, s.doy, s.tmax, s.tmin, s.tmid
FROM winners w
JOIN requests r ON r.request_id = w.request_id
JOIN profile k ON k.station_id = w.station_id AND ((k.n_months = 12 AND k.min_tmax_days >= r.min_days) OR k.is_latest)
JOIN series s ON s.station_id = k.station_id AND s.year = k.year"""

STATION_DEMAND_SQL = "WITH" + SEARCH_CTE + """
SELECT station_id, count(*) AS n_requests, count(DISTINCT (ref_latitude, ref_longitude)) AS n_points,
       min(miles_from_ref) AS min_miles, max(miles_from_ref) AS max_miles
FROM information WHERE outcome = 'found' GROUP BY station_id"""

QUALIFIED_STATIONS_SQL = "WITH" + CATALOG_CTE + "," + PROFILE_CTE.removeprefix("\n") + f""",
kept AS (
  SELECT station_id, year FROM profile WHERE (n_months = 12 AND min_tmax_days >= 15) OR is_latest
),
verdict AS (
  SELECT station_id, CAST(min(year) AS INTEGER) AS earliest_year, CAST(max(year) AS INTEGER) AS latest_year,
         count(*) AS n_years
  FROM kept GROUP BY station_id
  HAVING count(*) > 5 AND count(*) FILTER (WHERE year >= {AS_OF_YEAR} - 25) > 25
     AND count(*) FILTER (WHERE year BETWEEN 1900 AND 1955) > 30
)
SELECT c.station_id, c.name, c.latitude, c.longitude, v.earliest_year, v.latest_year, v.n_years
FROM (SELECT DISTINCT station_id, name, latitude, longitude FROM catalog
      WHERE last_year >= {AS_OF_YEAR} - 1 AND first_year <= 1900) c
JOIN verdict v ON v.station_id = c.station_id"""


def _requests_sql(first_year: str = "first_year", last_base_year: str = "last_base_year",
                  own_thresholds: bool = True, radius: str = "radius_deg") -> str:
    """Resolved requests with the given threshold expressions."""
    def own(col: str, default: str) -> str:
        return f"coalesce({col}, {default})" if own_thresholds else default
    r = f"coalesce(CAST({radius} AS DOUBLE), 3.0)" if own_thresholds or radius != "radius_deg" else "3.0"
    return f"""
  SELECT request_id, ref_latitude, ref_longitude, {r} AS radius_deg,
         {own(first_year, "1900") if first_year == "first_year" else first_year} AS first_year,
         {own("min_days", "15")} AS min_days, {own("recent_years", "5")} AS recent_years,
         least({own("trend_years", "25")}, 30) AS trend_years,
         {own(last_base_year, "1955") if last_base_year == "last_base_year" else last_base_year} AS last_base_year,
         {own("base_years", "30")} AS base_years,
         coalesce(ref_latitude IS NOT NULL AND ref_longitude IS NOT NULL
                  AND NOT isnan(ref_latitude) AND NOT isnan(ref_longitude)
                  AND ref_latitude BETWEEN -90 AND 90 AND ref_longitude BETWEEN -180 AND 180
                  AND {r} > 0 AND NOT isnan({r}), false) AS valid"""


def _winners_sql(requests_body: str, key: str, documented: bool = False) -> str:
    """CTEs ending in ``winners`` for resolved requests keyed by ``key`` (comma-separated columns)."""
    k = [c.strip() for c in key.split(",")]
    on = " AND ".join(f"r.{c} = c.{c}" for c in k)
    rk = ", ".join(f"r.{c}" for c in k)
    ck = ", ".join(f"c.{c}" for c in k)
    complete = "k.min_valid_days" if documented else "k.min_tmax_days"
    if documented:
        counts = f"""count(k.year) FILTER (WHERE k.year BETWEEN {AS_OF_YEAR} - 30 AND {AS_OF_YEAR} - 1) AS n_trend,
           count(k.year) FILTER (WHERE k.year BETWEEN {AS_OF_YEAR} - r.recent_years AND {AS_OF_YEAR} - 1) AS n_recent"""
        ok = "n_recent >= greatest(recent_years, 0) AND n_trend >= trend_years AND n_base >= base_years"
    else:
        counts = f"""count(k.year) FILTER (WHERE k.year >= {AS_OF_YEAR} - r.trend_years) AS n_trend,
           0 AS n_recent"""
        ok = "n_years > recent_years AND n_trend > trend_years AND n_base > base_years"
    return CATALOG_CTE + "," + PROFILE_CTE + f""",
requests AS ({requests_body}
),
pairs AS (
  SELECT DISTINCT {rk}, c.station_id, c.name, c.latitude, c.longitude, r.ref_latitude, r.ref_longitude
  FROM requests r
  JOIN (SELECT DISTINCT station_id, name, latitude, longitude, first_year, last_year FROM catalog) c
    ON abs(c.latitude - r.ref_latitude) < r.radius_deg AND abs(c.longitude - r.ref_longitude) < r.radius_deg
   AND c.last_year >= {AS_OF_YEAR} - 1 AND c.first_year <= r.first_year
  WHERE r.valid
),
candidates AS (
  SELECT * FROM (
    SELECT {key}, station_id, name, latitude, longitude, miles_from_ref,
           CAST(row_number() OVER (PARTITION BY {key}
                                   ORDER BY round(miles_from_ref, 6), station_id, latitude, longitude) AS INTEGER)
             AS rank
    FROM (SELECT *, {HAVERSINE} AS miles_from_ref FROM (SELECT *, {HAV_TERM} AS hav FROM pairs))
  ) WHERE rank <= 50
),
judged AS (
  SELECT *, has_data AND {ok} AS qualifies FROM (
    SELECT {ck}, c.rank, c.station_id, c.name, c.latitude, c.longitude, c.miles_from_ref,
           r.recent_years, r.trend_years, r.base_years, count(k.year) > 0 AS has_data,
           CAST(min(k.year) AS INTEGER) AS earliest_year, CAST(max(k.year) AS INTEGER) AS latest_year,
           count(k.year) AS n_years,
           count(k.year) FILTER (WHERE k.year BETWEEN r.first_year AND r.last_base_year) AS n_base,
           {counts}
    FROM candidates c
    JOIN requests r ON {on}
    LEFT JOIN profile k
      ON k.station_id = c.station_id AND ((k.n_months = 12 AND {complete} >= r.min_days) OR k.is_latest)
    GROUP BY ALL
  )
),
winners AS (
  SELECT * FROM judged WHERE qualifies QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY rank) = 1
)"""


LOAD_NEAREST_DOCUMENTED_SQL = "WITH" + _winners_sql(_requests_sql() + "\n  FROM search_requests", "request_id",
                                                     documented=True) + """
SELECT r.request_id,
       CASE WHEN w.request_id IS NOT NULL THEN 'found'
            WHEN EXISTS (SELECT 1 FROM candidates c WHERE c.request_id = r.request_id) THEN 'none_qualified'
            ELSE 'no_candidates' END AS outcome,
       w.station_id, w.name, w.earliest_year, w.latest_year, w.n_years, w.latitude, w.longitude,
       r.ref_latitude, r.ref_longitude, w.miles_from_ref
FROM requests r LEFT JOIN winners w ON w.request_id = r.request_id"""

COMPARE_POLICIES_SQL = "WITH" + _winners_sql(
    _requests_sql(own_thresholds=False).replace("SELECT request_id,", "SELECT request_id, 'a' AS policy,")
    + "\n  FROM search_requests\n  UNION ALL"
    + _requests_sql("1940", "1980", own_thresholds=False).replace("SELECT request_id,", "SELECT request_id, 'b' AS policy,")
    + "\n  FROM search_requests",
    "request_id, policy",
) + """
SELECT s.request_id, a.station_id AS station_a, a.miles_from_ref AS miles_a,
       b.station_id AS station_b, b.miles_from_ref AS miles_b,
       coalesce(a.station_id = b.station_id, false) AS same_station
FROM search_requests s
LEFT JOIN winners a ON a.request_id = s.request_id AND a.policy = 'a'
LEFT JOIN winners b ON b.request_id = s.request_id AND b.policy = 'b'"""

EXPAND_RADIUS_SEARCH_SQL = "WITH" + _winners_sql(
    "SELECT * REPLACE (step_radius AS radius_deg) FROM ("
    + _requests_sql(radius="NULL").replace("SELECT request_id,", "SELECT step, step_radius, request_id,")
    + "\n  FROM search_requests CROSS JOIN (VALUES (0, 0.5::DOUBLE), (1, 1.0::DOUBLE), (2, 2.0::DOUBLE), (3, 3.0::DOUBLE), (4, 6.0::DOUBLE)) AS t(step, step_radius))",
    "request_id, step",
) + """
SELECT s.request_id, f.radius_deg, f.station_id, f.rank, f.miles_from_ref
FROM search_requests s
LEFT JOIN (
  SELECT w.request_id, r.radius_deg, w.station_id, w.rank, w.miles_from_ref
  FROM winners w JOIN requests r ON r.request_id = w.request_id AND r.step = w.step
  QUALIFY row_number() OVER (PARTITION BY w.request_id ORDER BY w.step) = 1
) f ON f.request_id = s.request_id"""

REPEATED_SEARCHES_SQL = "WITH" + REQUESTS_CTE + """
SELECT r.ref_latitude, r.ref_longitude, r.radius_deg, r.min_days, r.recent_years, r.trend_years, r.first_year,
       r.last_base_year, r.base_years, count(*) AS n_requests,
       min(s.requested_at) AS first_requested_at, max(s.requested_at) AS last_requested_at
FROM requests r JOIN search_requests s ON s.request_id = r.request_id
WHERE r.valid
GROUP BY ALL HAVING count(*) >= 2"""
