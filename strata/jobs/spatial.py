"""Geographic and matching jobs over the current directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import SQL_APPEARANCES, SQL_CURRENT, SQL_CURRENT_TEXT, current, feed, runs, sql_blank, sql_normal, sql_number, sql_strip, sql_valid_point
from strata.jobs.quality import CONTACT_NORMALIZATION_SQL
from strata.operators import directory as D
from strata.operators import history as H
from strata.operators import matching as M
from strata.operators import spatial as S
from strata.schema import ATTRIBUTE_FIELDS
from strata.session import new_work_path, read_table
from strata.sources.files import read_parquet
from strata.sources.sinks import write_partitioned

_SQL_LOCATED = "WITH " + SQL_CURRENT + """,
pts AS (SELECT * FROM cur WHERE """ + sql_valid_point("latitude", "longitude") + ")"


def _sql_haversine(a: str, b: str) -> str:
    return (f"2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + "
            f"cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * "
            f"pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))")


GRID_DENSITY_SQL = _SQL_LOCATED + """
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS breweries FROM pts GROUP BY ALL"""


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breweries per one-degree cell."""
    return S.geo_grid_density(current(spark, data_dir))


IMPUTE_SQL = "WITH " + SQL_CURRENT + """,
n AS (SELECT *, """ + sql_normal("city") + " AS nc, " + sql_normal("state") + """ AS ns,
             coalesce(""" + sql_valid_point("latitude", "longitude") + """, false) AS ok FROM cur),
d AS (SELECT nc, ns, avg(latitude) AS la, avg(longitude) AS lo, count(*) AS donors
      FROM n WHERE ok AND nc IS NOT NULL AND ns IS NOT NULL GROUP BY ALL)
SELECT n.id, d.la AS latitude, d.lo AS longitude, coalesce(d.donors, 0) AS donors
FROM n LEFT JOIN d ON n.nc = d.nc AND n.ns = d.ns WHERE NOT n.ok"""


def impute_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A location for current breweries lacking one, from their city's breweries."""
    return S.impute_missing_coordinates(current(spark, data_dir))


OUTLIERS_SQL = _SQL_LOCATED + """,
n AS (SELECT id, latitude, longitude, """ + sql_normal("city") + " AS city, " + sql_normal("state") + """ AS state
      FROM pts),
g AS (SELECT state, city, median(latitude) AS latitude, median(longitude) AS longitude
      FROM n WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY ALL HAVING count(*) >= 5),
d AS (SELECT n.id, n.state, n.city, """ + _sql_haversine("n", "g") + """ AS distance_km
      FROM n JOIN g USING (state, city))
SELECT * FROM d WHERE distance_km > 50"""


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breweries more than 50 km from the median point of their city."""
    return S.coordinate_outliers(current(spark, data_dir))


OUTSIDE_STATE_SQL = _SQL_LOCATED + """,
g AS (SELECT *, """ + sql_normal("state") + """ AS gs FROM geo_areas),
own AS (SELECT p.id, g.state, p.latitude, p.longitude FROM pts p JOIN g ON """ + sql_normal("p.state") + """ = g.gs
        WHERE NOT (p.latitude BETWEEN g.min_latitude AND g.max_latitude
                   AND p.longitude BETWEEN g.min_longitude AND g.max_longitude))
SELECT o.id, o.state, o.latitude, o.longitude,
       (SELECT min(g2.state) FROM geo_areas g2 WHERE o.latitude BETWEEN g2.min_latitude AND g2.max_latitude
          AND o.longitude BETWEEN g2.min_longitude AND g2.max_longitude) AS located_state
FROM own o"""


def coordinates_outside_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breweries placed outside their own state's box, with the state they lie in."""
    return S.coordinates_outside_state(current(spark, data_dir), read_table(spark, data_dir, "geo_areas"))


NEARBY_PAIRS_SQL = _SQL_LOCATED + """,
c AS (SELECT id, latitude, longitude, CAST(floor(latitude / 0.01) AS BIGINT) AS band FROM pts)
SELECT a.id AS id_a, b.id AS id_b, """ + _sql_haversine("a", "b") + """ AS distance_km
FROM c a JOIN c b ON b.band BETWEEN a.band - 1 AND a.band + 1 AND a.id < b.id
WHERE """ + _sql_haversine("a", "b") + " <= 0.5"


def nearby_pairs(spark: SparkSession, data_dir: str, radius_km: float = 0.5) -> DataFrame:
    """Pairs of current breweries within half a kilometre."""
    return S.nearby_pairs(current(spark, data_dir), radius_km)


NEAREST_SQL = _SQL_LOCATED + """,
d AS (SELECT a.id, b.id AS other, """ + _sql_haversine("a", "b") + """ AS dist FROM pts a JOIN pts b ON a.id <> b.id)
SELECT id, arg_min(other, (dist, other)) AS nearest_id, min(dist) AS distance_km FROM d GROUP BY id"""


def nearest_brewery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each located current brewery, the nearest other one and its distance."""
    return S.nearest_brewery(current(spark, data_dir))


def _sql_match_keys() -> str:
    name = f"regexp_replace({sql_normal('name')}, ' llc$', '')"
    return ("WITH " + SQL_CURRENT + """,
p AS (SELECT id, """ + sql_normal("city") + f""" AS ck, nullif({name}, '') AS nk,
             regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM cur),
k AS (SELECT id, ck, nk, CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END AS d FROM p),
keys AS (SELECT id, ck, nk, CASE WHEN length(d) = 10 THEN d END AS pk FROM k),
pairs AS (
  SELECT a.id AS id_a, b.id AS id_b,
         (a.ck IS NOT NULL AND a.nk IS NOT NULL AND a.ck = b.ck AND a.nk = b.nk) AS by_name,
         (a.pk IS NOT NULL AND a.pk = b.pk) AS by_phone
  FROM keys a JOIN keys b ON a.id < b.id AND ((a.ck = b.ck AND a.nk = b.nk) OR a.pk = b.pk))""")


DUPLICATE_CANDIDATES_SQL = _sql_match_keys() + """
SELECT id_a, id_b, CASE WHEN by_name AND by_phone THEN 'both' WHEN by_name THEN 'name' ELSE 'phone' END AS rule
FROM pairs WHERE by_name OR by_phone"""


def duplicate_brewery_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current listings in one city with the same name, or with the same phone."""
    return M.duplicate_candidates(current(spark, data_dir))


ENTITY_CLUSTERS_SQL = "WITH RECURSIVE " + _sql_match_keys().removeprefix("WITH ") + """,
edges AS (SELECT id_a AS s, id_b AS t FROM pairs WHERE by_name OR by_phone
          UNION SELECT id_b, id_a FROM pairs WHERE by_name OR by_phone),
walk AS (
  SELECT s AS v, t AS r FROM edges UNION SELECT s, s FROM edges
  UNION SELECT w.v, e.t FROM walk w JOIN edges e ON e.s = w.r),
lab AS (SELECT v AS id, min(r) AS cluster_id FROM walk GROUP BY v)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab"""


def brewery_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate listings resolved into connected groups of ids."""
    return M.entity_clusters(current(spark, data_dir))


def _sql_blank_free(c: str) -> str:
    return f"first({c} ORDER BY k) FILTER (WHERE NOT {sql_blank(c)}) AS {c}"


GOLDEN_DIRECTORY_SQL = ENTITY_CLUSTERS_SQL.rpartition("SELECT id, cluster_id")[0] + """,
rows AS (SELECT r.*, coalesce(l.cluster_id, r.id) AS entity_id,
                row_number() OVER (PARTITION BY coalesce(l.cluster_id, r.id)
                                   ORDER BY r.started_at DESC, r.landed_at DESC, r.page DESC, r.pos DESC) AS k
         FROM ranked r LEFT JOIN lab l ON l.id = r.id WHERE r.rn = 1 AND r.is_active)
SELECT entity_id, list(id ORDER BY id) AS listing_ids, """ + ", ".join(
    _sql_blank_free(c) if c in M.FILLED_FIELDS else
    f"{sql_number(f'first({c} ORDER BY k)')} AS {c}" if c in ("longitude", "latitude") else f"first({c} ORDER BY k) AS {c}"
    for c in ATTRIBUTE_FIELDS) + " FROM rows GROUP BY entity_id"


def golden_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per real brewery, merged from its duplicate listings."""
    landed, log = feed(spark, data_dir), runs(spark, data_dir)
    return M.golden_directory(H.active(H.newest_versions(H.recent_rows(landed, log), log)))


def _sql_fits(lat: str, lon: str) -> str:
    return f"({lat} BETWEEN min_latitude AND max_latitude AND {lon} BETWEEN min_longitude AND max_longitude)"


_SQL_REPAIR = """CASE WHEN """ + _sql_fits("lat", "lon") + " THEN NULL WHEN " + _sql_fits("clat", "clon") + """ THEN 'comma'
                     WHEN """ + _sql_fits("lon", "lat") + """ THEN 'swapped' END"""
_SQL_REPAIRED = """CASE repair WHEN 'comma' THEN clon WHEN 'swapped' THEN lat ELSE lon END AS longitude,
       CASE repair WHEN 'comma' THEN clat WHEN 'swapped' THEN lon ELSE lat END AS latitude"""
_SQL_READINGS = (sql_number("longitude") + " AS lon, " + sql_number("latitude") + " AS lat, "
                 + sql_number("replace(longitude, ',', '.')") + " AS clon, " + sql_number("replace(latitude, ',', '.')") + " AS clat")
COORDINATE_REPAIR_SQL = "WITH " + SQL_CURRENT_TEXT + """,
boxes AS (SELECT """ + sql_normal("state") + """ AS ns, * FROM geo_areas
          QUALIFY row_number() OVER (PARTITION BY """ + sql_normal("state") + """ ORDER BY state) = 1),
n AS (SELECT c.id, """ + _SQL_READINGS + """, b.*
      FROM cur_text c LEFT JOIN boxes b ON b.ns = """ + sql_normal("c.state") + """ WHERE c.is_active),
r AS (SELECT *, """ + _SQL_REPAIR + """ AS repair FROM n)
SELECT id, """ + _SQL_REPAIRED + """, repair FROM r"""


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations of current breweries, with swapped and comma-decimal coordinates recovered."""
    landed, log = feed(spark, data_dir), runs(spark, data_dir)
    listings = H.active(H.current_rows_text(H.recent_rows(landed, log), log))
    return S.repair_coordinates(listings, read_table(spark, data_dir, "geo_areas"))


def _sql_known_state(c: str) -> str:
    return (f"(SELECT min(g.state) FROM areas g WHERE g.ns = {sql_normal(f'c.{c}')}), "
            f"(SELECT min(g.state) FROM areas g WHERE g.state_code = upper({sql_strip(f'c.{c}')}))")


def _sql_tidy(c: str) -> str:
    return f"nullif(trim(regexp_replace(nfc_normalize({c}), '\\s+', ' ', 'g')), '') AS {c}"


CLEAN_DIRECTORY_SQL = "WITH " + SQL_CURRENT_TEXT + """,
contacts AS (""" + CONTACT_NORMALIZATION_SQL + """),
areas AS (SELECT *, """ + sql_normal("state") + " AS ns, " + sql_normal("country") + """ AS nc FROM geo_areas),
s AS (SELECT c.*, coalesce(""" + _sql_known_state("state") + ", " + _sql_known_state("state_province") + """) AS known
      FROM cur_text c WHERE is_active),
n AS (SELECT s.id, name, city, known, (SELECT min(type_code) FROM type_codes WHERE type_code = """ + sql_normal("s.brewery_type") + """) AS brewery_type,
             coalesce(b.country, (SELECT min(a.country) FROM areas a WHERE a.nc = """ + sql_normal("s.country") + """)) AS country,
             """ + _SQL_READINGS + """, min_latitude, max_latitude, min_longitude, max_longitude
      FROM s LEFT JOIN geo_areas b ON b.state = known),
r AS (SELECT *, """ + _SQL_REPAIR + """ AS repair FROM n),
p AS (SELECT *, """ + _SQL_REPAIRED + """ FROM r)
SELECT id, """ + _sql_tidy("name") + ", brewery_type, " + _sql_tidy("city") + """, known AS state, country, postal_code, phone_digits, website_host,
       CASE WHEN """ + sql_valid_point("latitude", "longitude") + """ THEN longitude END AS longitude,
       CASE WHEN """ + sql_valid_point("latitude", "longitude") + """ THEN latitude END AS latitude
FROM p JOIN contacts USING (id)"""


def clean_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current directory in one canonical, checked form, stored partitioned by state and read back."""
    landed, log = feed(spark, data_dir), runs(spark, data_dir)
    listings = H.active(H.current_rows_text(H.recent_rows(landed, log), log))
    clean = D.clean_directory(listings, read_table(spark, data_dir, "type_codes"), read_table(spark, data_dir, "geo_areas"))
    path = write_partitioned(clean, new_work_path(spark, "directory"), "state")
    return read_parquet(spark, path, clean.schema)


COORDINATE_DRIFT_SQL = "WITH " + SQL_APPEARANCES + """,
n AS (SELECT id, run_id, started_at, """ + sql_number("latitude") + " AS latitude, " + sql_number("longitude") + """ AS longitude FROM app),
v AS (SELECT * FROM n WHERE """ + sql_valid_point("latitude", "longitude") + """),
b AS (SELECT *, lag(struct_pack(run_id := run_id, latitude := latitude, longitude := longitude))
               OVER (PARTITION BY id ORDER BY started_at, run_id) AS a FROM v)
SELECT id, run_id, a.run_id AS previous_run_id, """ + _sql_haversine("a", "b") + """ AS distance_km
FROM b WHERE a.latitude <> latitude OR a.longitude <> longitude"""


def coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each brewery's location moved between consecutive appearances in the feed."""
    return S.coordinate_drift(H.appearances(feed(spark, data_dir), runs(spark, data_dir)))


def name_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current breweries in one state with nearly identical names (trigram Jaccard)."""
    return M.name_near_duplicates(current(spark, data_dir))
