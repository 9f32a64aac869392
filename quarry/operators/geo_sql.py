"""Reference SQL (DuckDB dialect) for the deterministic geo operators, over ``buildings``."""

GEO_POINTS_SQL = """
SELECT DISTINCT building_id, latitude_wgs84, longitude_wgs84, postal_code FROM buildings
"""

GEO_DISTANCE_SQL = f"""
WITH p AS ({GEO_POINTS_SQL}),
t AS (
  SELECT *, pow(sin((radians(61.4497) - radians(latitude_wgs84)) / 2), 2)
          + cos(radians(latitude_wgs84)) * cos(radians(61.4497))
          * pow(sin((radians(23.8561) - radians(longitude_wgs84)) / 2), 2) AS a
  FROM p WHERE latitude_wgs84 IS NOT NULL AND longitude_wgs84 IS NOT NULL
)
SELECT building_id, latitude_wgs84, longitude_wgs84, postal_code,
       2 * 6378.1 * atan2(sqrt(least(greatest(a, 0), 1)), sqrt(1 - least(greatest(a, 0), 1))) AS distance_km
FROM t
"""

GEO_DISTANCE_AS_CODED_SQL = f"""
WITH p AS ({GEO_POINTS_SQL}),
t AS (
  SELECT *, sin(pow(radians(61.4497) - radians(latitude_wgs84), 2) / 4)
          + cos(radians(latitude_wgs84)) * cos(radians(61.4497))
          * sin(pow(radians(23.8561) - radians(longitude_wgs84), 2) / 4) AS a
  FROM p WHERE latitude_wgs84 IS NOT NULL AND longitude_wgs84 IS NOT NULL
)
SELECT building_id, latitude_wgs84, longitude_wgs84, postal_code,
       2 * 6378.1 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
FROM t
"""

_GRID = f"""
grid AS (
  SELECT *, CAST(floor(latitude_wgs84 * 4) AS INTEGER) AS prediction
  FROM ({GEO_POINTS_SQL}) WHERE latitude_wgs84 IS NOT NULL AND longitude_wgs84 IS NOT NULL
),
anchor AS (
  SELECT prediction FROM grid WHERE building_id = '031415926K'
  ORDER BY latitude_wgs84, longitude_wgs84 LIMIT 1
)"""

GEO_ANCHOR_CLUSTER_SQL = f"""
WITH {_GRID}
SELECT building_id, latitude_wgs84, longitude_wgs84, postal_code, prediction
FROM grid WHERE prediction IN (SELECT prediction FROM anchor)
"""

GEO_RADIUS_SQL = f"""
WITH {_GRID},
c AS (SELECT prediction, avg(latitude_wgs84) AS center_lat, avg(longitude_wgs84) AS center_lon,
             count(*) AS n FROM grid GROUP BY prediction),
d AS (
  SELECT g.prediction, pow(sin((radians(c.center_lat) - radians(g.latitude_wgs84)) / 2), 2)
       + cos(radians(g.latitude_wgs84)) * cos(radians(c.center_lat))
       * pow(sin((radians(c.center_lon) - radians(g.longitude_wgs84)) / 2), 2) AS a
  FROM grid g JOIN c ON c.prediction = g.prediction
)
SELECT c.prediction, c.center_lat, c.center_lon, CAST(c.n AS BIGINT) AS n_points,
  max(2 * 6378.1 * atan2(sqrt(least(greatest(a, 0), 1)), sqrt(1 - least(greatest(a, 0), 1)))) AS max_distance_km
FROM d JOIN c ON c.prediction = d.prediction
GROUP BY c.prediction, c.center_lat, c.center_lon, c.n
"""

GEO_SHARE_SQL = f"""
WITH {_GRID},
cl AS (SELECT * FROM grid WHERE prediction IN (SELECT prediction FROM anchor))
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE postal_code = '33720') AS BIGINT) AS matching,
       CAST(round(CAST(count(*) FILTER (WHERE postal_code = '33720') AS DECIMAL(20,0)) * 100
                  / count(*), 2) AS DOUBLE) AS percent
FROM cl HAVING count(*) > 0
"""

BUILDING_REGISTER_SQL = """
WITH place AS (
  SELECT building_id, list_sort(list(DISTINCT (latitude_wgs84, longitude_wgs84))) AS places FROM buildings
  WHERE isfinite(latitude_wgs84) AND isfinite(longitude_wgs84) GROUP BY building_id
),
address AS (
  SELECT building_id, list((street, house_number, postal_code, municipality)
      ORDER BY street NULLS FIRST, house_number NULLS FIRST, postal_code NULLS FIRST, municipality NULLS FIRST) AS addresses
  FROM (SELECT DISTINCT building_id, street, house_number, postal_code, municipality FROM buildings) GROUP BY building_id
)
SELECT building_id, places[1][1] AS latitude_wgs84, places[1][2] AS longitude_wgs84,
       coalesce(len(places), 0) AS n_locations, addresses
FROM address LEFT JOIN place USING (building_id)
"""
