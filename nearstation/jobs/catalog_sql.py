"""Reference SQL (DuckDB dialect) for the metadata and catalog jobs.

Each constant states, over the input tables registered as views under
their own names, the rows its job returns. Tests run both and compare.
"""

# Parsed station lines.
STATIONS_CTE = """
stations AS (
  SELECT CAST(line_no AS BIGINT) AS line_no,
         NULLIF(trim(substr(line, 1, 11)), '') AS station_id,
         TRY_CAST(NULLIF(trim(substr(line, 12, 9)), '') AS DOUBLE) AS latitude,
         TRY_CAST(NULLIF(trim(substr(line, 22, 9)), '') AS DOUBLE) AS longitude,
         TRY_CAST(NULLIF(trim(substr(line, 32, 6)), '') AS DOUBLE) AS elevation,
         NULLIF(trim(substr(line, 39, 34)), '') AS name,
         NULLIF(trim(substr(line, 74, 9)), '') AS other1,
         NULLIF(trim(substr(line, 84, 2)), '') AS other2
  FROM station_lines
  WHERE trim(line) <> ''
)"""

# Parsed inventory lines.
INVENTORY_CTE = """
inventory AS (
  SELECT CAST(line_no AS BIGINT) AS line_no,
         NULLIF(trim(substr(line, 1, 2)), '') AS country,
         NULLIF(trim(substr(line, 1, 11)), '') AS station_id,
         TRY_CAST(NULLIF(trim(substr(line, 12, 9)), '') AS DOUBLE) AS latitude,
         TRY_CAST(NULLIF(trim(substr(line, 22, 9)), '') AS DOUBLE) AS longitude,
         NULLIF(trim(substr(line, 32, 4)), '') AS element,
         TRY_CAST(NULLIF(trim(substr(line, 37, 4)), '') AS INTEGER) AS first_year,
         TRY_CAST(NULLIF(trim(substr(line, 42, 4)), '') AS INTEGER) AS last_year
  FROM inventory_lines
  WHERE trim(line) <> ''
)"""

JOINED_CTE = STATIONS_CTE + "," + INVENTORY_CTE + """,
joined AS (
  SELECT s.station_id, s.latitude, s.longitude, s.elevation, s.name, s.other1, s.other2,
         i.country, i.element, i.first_year, i.last_year
  FROM stations s
  JOIN inventory i
    ON s.station_id = i.station_id AND s.latitude = i.latitude AND s.longitude = i.longitude
)"""

# The element sets of the catalog build.
ELEMENT_SETS_CTE = """
element_sets(set_name, element) AS (
  VALUES ('all', 'TAVG'), ('all', 'TMAX'), ('all', 'TMIN'), ('all', 'PRCP'), ('all', 'SNOW'),
         ('no_tavg', 'TMAX'), ('no_tavg', 'TMIN'), ('no_tavg', 'PRCP'), ('no_tavg', 'SNOW'),
         ('temps', 'TMAX'), ('temps', 'TMIN'),
         ('tmax', 'TMAX')
)"""

BY_SET_CTE = JOINED_CTE + "," + ELEMENT_SETS_CTE + """,
by_set AS (
  SELECT e.set_name, j.station_id, j.latitude, j.longitude, j.name, j.element, j.first_year, j.last_year
  FROM joined j JOIN element_sets e ON j.element = e.element
)"""

CATALOG_CTE = JOINED_CTE + """,
catalog AS (
  SELECT station_id, latitude, longitude, name, element, first_year, last_year
  FROM joined WHERE element = 'TMAX'
)"""

AS_OF_YEAR = "CAST(year(current_date) AS INTEGER)"

SCAN_STATIONS_SQL = "WITH" + STATIONS_CTE + " SELECT * FROM stations"

SCAN_INVENTORY_SQL = "WITH" + INVENTORY_CTE + " SELECT * FROM inventory"

JOIN_STATION_INVENTORY_SQL = "WITH" + JOINED_CTE + " SELECT * FROM joined"

FILTER_ELEMENTS_SQL = "WITH" + BY_SET_CTE + " SELECT * FROM by_set"

PROFILE_ELEMENT_SETS_SQL = "WITH" + BY_SET_CTE + """
SELECT n.set_name,
       count(b.set_name) AS n_rows,
       count(b.station_id) AS n_station_id, count(b.latitude) AS n_latitude,
       count(b.longitude) AS n_longitude, count(b.name) AS n_name, count(b.element) AS n_element,
       count(b.first_year) AS n_first_year, count(b.last_year) AS n_last_year
FROM (VALUES ('all'), ('no_tavg'), ('temps'), ('tmax')) AS n(set_name)
LEFT JOIN by_set b ON b.set_name = n.set_name
GROUP BY n.set_name"""

WRITE_CATALOG_SQL = "WITH" + BY_SET_CTE + """
SELECT CASE WHEN set_name = 'no_tavg' THEN 'all' ELSE 'tmax' END AS catalog, count(*) AS n_rows
FROM by_set WHERE set_name IN ('no_tavg', 'tmax') GROUP BY set_name"""

BUILD_CATALOG_SQL = "WITH" + CATALOG_CTE + " SELECT * FROM catalog"

SCAN_CATALOG_SQL = "WITH" + CATALOG_CTE + """
SELECT station_id, name, latitude, longitude, first_year, last_year FROM catalog"""

FILTER_ACTIVE_SQL = "WITH" + CATALOG_CTE + f" SELECT * FROM catalog WHERE last_year >= {AS_OF_YEAR} - 1"

FILTER_LONG_RECORD_SQL = "WITH" + CATALOG_CTE + " SELECT * FROM catalog WHERE first_year <= 1900"

STATION_LABELS_SQL = "WITH" + CATALOG_CTE + """
SELECT station_id, latitude, longitude,
       CAST(CAST(printf('%.2f', latitude) AS DOUBLE) AS VARCHAR) || ' latitude '
       || CAST(CAST(printf('%.2f', longitude) AS DOUBLE) AS VARCHAR) || ' longitude' AS label
FROM (SELECT DISTINCT station_id, latitude, longitude FROM catalog
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

COORDINATE_MISMATCH_AUDIT_SQL = "WITH" + STATIONS_CTE + "," + INVENTORY_CTE + """
SELECT i.station_id, i.latitude AS inv_latitude, i.longitude AS inv_longitude,
       count(*) AS n_lines, count(DISTINCT i.element) AS n_elements
FROM inventory i
WHERE i.station_id IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM stations s
                  WHERE s.station_id = i.station_id AND s.latitude = i.latitude AND s.longitude = i.longitude)
GROUP BY i.station_id, i.latitude, i.longitude"""

DUPLICATE_STATION_LINES_SQL = "WITH" + STATIONS_CTE + """
SELECT station_id, count(*) AS n_lines,
       count(DISTINCT {'la': latitude, 'lo': longitude, 'el': elevation, 'n': name, 'o1': other1, 'o2': other2})
         AS n_versions
FROM stations WHERE station_id IS NOT NULL
GROUP BY station_id HAVING count(*) >= 2"""
