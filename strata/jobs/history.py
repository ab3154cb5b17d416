"""Jobs over the landed feed across runs: snapshot, history, changes and gold series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import (ATTR_COLS, SOURCE_COLS, SQL_APPEARANCES, SQL_CURRENT, current, feed, runs,
                                sql_key, sql_normal)
from strata.operators import directory as D
from strata.operators import history as H
from strata.plans import incremental as I
from strata.plans import publish
from strata.session import new_work_path, read_table
from strata.sources.files import read_parquet
from strata.sources.sinks import write_partitioned
from strata.functions.text import normal_key
from strata.schema import SOURCE_FIELDS

CURRENT_SNAPSHOT_SQL = "WITH " + SQL_CURRENT + """
SELECT * FROM snap"""


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brewery's newest version with typed coordinates and whether it is still listed."""
    return H.current_snapshot(feed(spark, data_dir), runs(spark, data_dir))


UPSERT_LATEST_SQL = "WITH " + SQL_CURRENT + """,
app2 AS (SELECT f.id, f.run_id, i.started_at FROM brewery_feed f JOIN info2 i USING (run_id)),
firsts AS (SELECT id, arg_min(run_id, started_at) AS first_run_id FROM app2 GROUP BY id)
SELECT s.id, s.name, s.brewery_type, s.address_1, s.address_2, s.address_3, s.city, s.state_province,
       s.postal_code, s.country, s.longitude, s.latitude, s.phone, s.website_url, s.state, s.street,
       f.first_run_id, s.last_run_id, s.is_active
FROM snap s JOIN firsts f USING (id)"""


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every run into a stored silver table, one run at a time in order of start."""
    out = I.upsert_runs(spark, feed(spark, data_dir), runs(spark, data_dir), new_work_path(spark, "upsert"))
    return out.select(*SOURCE_FIELDS, "first_run_id", "last_run_id", "is_active")


BRONZE_BY_RUN_SQL = f"SELECT {SOURCE_COLS}, run_id FROM brewery_feed"


def append_runs_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run into a bronze table partitioned by run (each run replaces only its
    own partition) and read the table back."""
    path = new_work_path(spark, "bronze-by-run")
    f = feed(spark, data_dir)
    I.load_runs_into_bronze(f, path)
    return I.read_bronze_runs(spark, path)


SNAPSHOT_DIFF_SQL = "WITH " + SQL_APPEARANCES + """,
pick AS (SELECT run_id FROM info2 WHERE complete ORDER BY started_at DESC, run_id DESC LIMIT 2),
b_run AS (SELECT max_by(p.run_id, i.started_at) AS r FROM pick p JOIN info2 i USING (run_id)),
a_run AS (SELECT min_by(p.run_id, i.started_at) AS r FROM pick p JOIN info2 i USING (run_id)),
a AS (SELECT * FROM app WHERE run_id = (SELECT r FROM a_run)),
b AS (SELECT * FROM app WHERE run_id = (SELECT r FROM b_run)),
j AS (SELECT coalesce(a.id, b.id) AS id, a.id IS NOT NULL AS in_a, b.id IS NOT NULL AS in_b,
        list_filter([""" + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in ATTR_COLS.split(", ")) + """], lambda x: x IS NOT NULL) AS diff
      FROM a FULL JOIN b ON a.id = b.id)
SELECT id, CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_a AND in_b THEN diff ELSE []::VARCHAR[] END AS changed_fields
FROM j WHERE NOT in_a OR NOT in_b OR len(diff) > 0"""


def snapshot_diff(spark: SparkSession, data_dir: str, run_a: int | None = None,
                  run_b: int | None = None) -> DataFrame:
    """Breweries added, removed and changed between two runs (default: the last two complete)."""
    return H.snapshot_diff(feed(spark, data_dir), runs(spark, data_dir), run_a, run_b)


_SQL_CHANGES = "WITH " + SQL_APPEARANCES + """,
seq AS (
  SELECT *, lag(struct_pack(""" + ", ".join(f"{c} := {c}" for c in ATTR_COLS.split(", ")) + """))
              OVER (PARTITION BY id ORDER BY started_at, run_id) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY started_at, run_id) AS k
  FROM app),
flagged AS (
  SELECT *, k = 1 OR """ + " OR ".join(f"prev.{c} IS DISTINCT FROM {c}" for c in ATTR_COLS.split(", ")) + """ AS starts
  FROM seq)"""

HISTORY_SQL = _SQL_CHANGES + """,
v AS (SELECT * FROM flagged WHERE starts)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY started_at, run_id) AS INTEGER) AS version_no,
       started_at AS valid_from, lead(started_at) OVER (PARTITION BY id ORDER BY started_at, run_id) AS valid_to,
       lead(started_at) OVER (PARTITION BY id ORDER BY started_at, run_id) IS NULL AS is_current,
       """ + ATTR_COLS + """
FROM v"""


def brewery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brewery's versions with their validity intervals over the run timeline."""
    return H.history_versions(feed(spark, data_dir), runs(spark, data_dir))


LIFECYCLE_SQL = _SQL_CHANGES + """
SELECT id, min(started_at) AS first_seen, max(started_at) AS last_seen, count(*) AS runs_seen,
       CAST(count(*) FILTER (WHERE starts) AS INTEGER) AS versions
FROM flagged GROUP BY id"""


def brewery_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brewery: first and last listed, runs listed in and number of versions."""
    return H.lifecycle(feed(spark, data_dir), runs(spark, data_dir))


TYPE_TRANSITIONS_SQL = "WITH " + SQL_APPEARANCES + """,
t AS (SELECT id, started_at, run_id, """ + sql_key("brewery_type") + """ AS t FROM app),
m AS (SELECT id, lag(t) OVER w AS from_type, t AS to_type, row_number() OVER w AS k
      FROM t WINDOW w AS (PARTITION BY id ORDER BY started_at, run_id))
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT id) AS breweries
FROM m WHERE k > 1 AND from_type IS DISTINCT FROM to_type GROUP BY ALL"""


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves between normalised types across consecutive appearances."""
    return H.type_transitions(feed(spark, data_dir), runs(spark, data_dir))


FIELD_CHANGES_SQL = _SQL_CHANGES + """,
long AS (
  SELECT id, unnest([""" + ", ".join(f"'{c}'" for c in ATTR_COLS.split(", ")) + """]) AS field,
         unnest([""" + ", ".join(f"prev.{c} IS DISTINCT FROM {c}" for c in ATTR_COLS.split(", ")) + """]) AS changed
  FROM flagged WHERE k > 1)
SELECT field, count(*) FILTER (WHERE changed) AS changes,
       count(DISTINCT id) FILTER (WHERE changed) AS breweries_changed
FROM long GROUP BY field"""


def field_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute: changes between consecutive appearances and breweries that changed."""
    return H.field_change_frequency(feed(spark, data_dir), runs(spark, data_dir))


CHURN_SQL = "WITH " + SQL_APPEARANCES + """,
cr AS (SELECT run_id, started_at, lag(run_id) OVER (ORDER BY started_at, run_id) AS prev_run
       FROM info2 WHERE complete),
a AS (SELECT app.id, app.run_id, """ + sql_key("app.state") + """ AS st FROM app JOIN cr USING (run_id)),
cur AS (SELECT a.*, cr.prev_run FROM a JOIN cr USING (run_id)),
parts AS (
  SELECT c.run_id, c.st, 1 AS listed, (p.id IS NULL)::int AS added, 0 AS removed
  FROM cur c LEFT JOIN a p ON p.id = c.id AND p.run_id = c.prev_run
  UNION ALL
  SELECT cr.run_id, p.st, 0, 0, 1
  FROM cr JOIN a p ON p.run_id = cr.prev_run
  LEFT JOIN a c ON c.id = p.id AND c.run_id = cr.run_id
  WHERE c.id IS NULL),
sums AS (SELECT run_id, st, sum(listed) AS listed, sum(added) AS added, sum(removed) AS removed FROM parts GROUP BY ALL)
SELECT run_id, st AS state, listed::BIGINT AS listed,
       CASE WHEN prev_run IS NOT NULL THEN added END::BIGINT AS added,
       CASE WHEN prev_run IS NOT NULL THEN removed END::BIGINT AS removed
FROM sums JOIN cr USING (run_id)"""


def churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete run and state: breweries listed, added and removed since the previous one."""
    return H.churn_by_state(feed(spark, data_dir), runs(spark, data_dir))


_SQL_RUN_COUNTS = "WITH " + SQL_APPEARANCES + """,
rc AS (SELECT run_id, """ + sql_normal("brewery_type") + """ AS brewery_type, """ + sql_normal("state") + """ AS state,
              count(*) AS breweries
       FROM app GROUP BY ALL)"""

RUN_COUNTS_SQL = _SQL_RUN_COUNTS + """
SELECT run_id, brewery_type, state, breweries FROM rc"""

GOLD_DAILY_SQL = _SQL_RUN_COUNTS + """
SELECT rc.run_id, r.logical_date, rc.brewery_type, rc.state, rc.breweries
FROM rc JOIN extract_runs r USING (run_id)"""


def gold_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct breweries per normalised type and state in every landed run."""
    return H.gold_daily_counts(feed(spark, data_dir), runs(spark, data_dir))


GOLD_DAY_OVER_DAY_SQL = _SQL_RUN_COUNTS + """,
cr AS (SELECT run_id, lag(run_id) OVER (ORDER BY started_at, run_id) AS prev_run
       FROM info2 WHERE complete),
cur AS (SELECT rc.* FROM rc JOIN cr USING (run_id)),
prev AS (SELECT cr.run_id, rc.brewery_type, rc.state, rc.breweries AS previous
         FROM cr JOIN rc ON rc.run_id = cr.prev_run),
j AS (SELECT coalesce(c.run_id, p.run_id) AS run_id, coalesce(c.brewery_type, p.brewery_type) AS brewery_type,
             coalesce(c.state, p.state) AS state, coalesce(c.breweries, 0) AS breweries, p.previous
      FROM cur c FULL JOIN prev p ON c.run_id = p.run_id AND c.brewery_type IS NOT DISTINCT FROM p.brewery_type
                                  AND c.state IS NOT DISTINCT FROM p.state)
SELECT j.run_id, brewery_type, state, breweries,
       CASE WHEN cr.prev_run IS NOT NULL THEN coalesce(previous, 0) END AS previous,
       breweries - CASE WHEN cr.prev_run IS NOT NULL THEN coalesce(previous, 0) END AS delta
FROM j JOIN cr USING (run_id)"""


def gold_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete run and group: count, previous complete run's count, and change."""
    return H.gold_day_over_day(feed(spark, data_dir), runs(spark, data_dir))


CURRENT_GOLD_SQL = "WITH " + SQL_CURRENT + """
SELECT """ + sql_normal("brewery_type") + """ AS brewery_type, """ + sql_normal("state") + """ AS state,
       count(*) AS breweries
FROM cur GROUP BY ALL"""


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-directory gold kept up to date run by run, recomputing only touched groups."""
    return I.incremental_gold(spark, feed(spark, data_dir), runs(spark, data_dir), new_work_path(spark, "gold-inc"))


LATE_PAGE_IMPACT_SQL = """
SELECT f.run_id, nullif(f.brewery_type, '') AS brewery_type, nullif(f.state, '') AS state,
       count(*) AS qty_brewery_type_location,
       count(*) FILTER (WHERE epoch_us(f.landed_at) - epoch_us(r.started_at) <= 86400000000) AS qty_on_time
FROM brewery_feed f JOIN extract_runs r USING (run_id) WHERE nullif(f.brewery_type, '') IS NOT NULL
GROUP BY ALL HAVING qty_on_time < qty_brewery_type_location"""


def late_page_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the gold groups whose counts depend on pages that landed more than a day late."""
    return H.late_page_impact(feed(spark, data_dir), runs(spark, data_dir))


_SQL_RUNS_IN_ORDER = """
o AS (SELECT f.run_id, count(DISTINCT f.id) AS listed, row_number() OVER (ORDER BY any_value(r.started_at), f.run_id) AS k
      FROM brewery_feed f JOIN extract_runs r USING (run_id) GROUP BY f.run_id)"""

GUARDED_PUBLISH_SQL = "WITH RECURSIVE " + _SQL_RUNS_IN_ORDER + """,
d AS (
  SELECT k, run_id, listed, NULL::BIGINT AS baseline_run_id, NULL::BIGINT AS baseline_listed, true AS published,
         run_id AS last_run, listed AS last_listed FROM o WHERE k = 1
  UNION ALL
  SELECT o.k, o.run_id, o.listed, d.last_run, d.last_listed, 10 * o.listed >= 9 * d.last_listed,
         CASE WHEN 10 * o.listed >= 9 * d.last_listed THEN o.run_id ELSE d.last_run END,
         CASE WHEN 10 * o.listed >= 9 * d.last_listed THEN o.listed ELSE d.last_listed END
  FROM d JOIN o ON o.k = d.k + 1)
SELECT run_id, listed, baseline_run_id, baseline_listed, published FROM d"""


def guarded_publish(spark: SparkSession, data_dir: str, least_share: float = 0.9) -> DataFrame:
    """Publish each run's gold unless its listing is much smaller than the last published one; return the decisions."""
    root = new_work_path(spark, "guarded")
    publish.publish_runs(spark, feed(spark, data_dir), runs(spark, data_dir), root, least_share)
    return publish.decisions(spark, root)


VERSIONED_GOLD_SQL = "WITH " + _SQL_RUNS_IN_ORDER + """
SELECT o.k AS version, f.run_id, nullif(f.brewery_type, '') AS brewery_type, nullif(f.state, '') AS state,
       count(nullif(f.brewery_type, '')) AS qty_brewery_type_location
FROM brewery_feed f JOIN o USING (run_id) GROUP BY ALL"""


def versioned_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's gold as a new version of one table, and read all versions back."""
    root = new_work_path(spark, "versions")
    publish.publish_runs(spark, feed(spark, data_dir), runs(spark, data_dir), root)
    return publish.all_versions(spark, root)


GOLD_BACKFILL_SQL = """
WITH present AS (SELECT DISTINCT run_id FROM brewery_feed),
chosen AS (SELECT logical_date, max_by(run_id, started_at) AS run_id
           FROM extract_runs JOIN present USING (run_id) GROUP BY logical_date)
SELECT c.logical_date, c.run_id, nullif(f.brewery_type, '') AS brewery_type, nullif(f.state, '') AS state,
       count(nullif(f.brewery_type, '')) AS qty_brewery_type_location
FROM brewery_feed f JOIN chosen c USING (run_id) GROUP BY ALL"""


def gold_backfill(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """Gold per logical date for a date range, replacing only those dates' partitions."""
    path = new_work_path(spark, "gold-by-date")
    I.backfill_gold(feed(spark, data_dir), runs(spark, data_dir), path, first, last)
    return I.read_gold_by_date(spark, path)


# ---------------------------------------------------------------- current-directory reports

TYPE_STATE_GRID_SQL = "WITH " + SQL_CURRENT + """,
c AS (SELECT """ + sql_normal("brewery_type") + """ AS t, """ + sql_normal("state") + """ AS s, count(*) AS n
      FROM cur GROUP BY ALL)
SELECT tc.type_code, g.state, g.country, coalesce(c.n, 0) AS breweries
FROM type_codes tc CROSS JOIN geo_areas g
LEFT JOIN c ON c.t = tc.type_code AND c.s = """ + sql_normal("g.state")


def type_state_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breweries for every known type and state, zeros included."""
    return D.type_state_grid(current(spark, data_dir), read_table(spark, data_dir, "type_codes"),
                             read_table(spark, data_dir, "geo_areas"))


STATE_TYPE_PIVOT_SQL = "WITH " + SQL_CURRENT + """,
n AS (SELECT """ + sql_normal("state") + """ AS state, """ + sql_normal("brewery_type") + """ AS t FROM cur)
SELECT state, """ + ", ".join(
    f"count(*) FILTER (WHERE t = '{t}') AS {t}" for t in D.TYPE_COLUMNS) + """,
       count(*) FILTER (WHERE t IS NULL OR t NOT IN (""" + ", ".join(f"'{t}'" for t in D.TYPE_COLUMNS) + """)) AS other
FROM n GROUP BY state"""


def state_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state, one count column per type plus other."""
    return D.state_type_pivot(current(spark, data_dir))


GEO_ROLLUP_SQL = "WITH " + SQL_CURRENT + """,
n AS (SELECT """ + sql_normal("country") + " AS country, " + sql_normal("state") + " AS state, " + \
    sql_normal("city") + """ AS city FROM cur)
SELECT 3 AS level, country, state, city, count(*) AS breweries FROM n GROUP BY ALL
UNION ALL SELECT 2, country, state, NULL, count(*) FROM n GROUP BY country, state
UNION ALL SELECT 1, country, NULL, NULL, count(*) FROM n GROUP BY country
UNION ALL SELECT 0, NULL, NULL, NULL, count(*) FROM n"""


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries by country, state and city with subtotals and a grand total."""
    return D.geo_rollup(current(spark, data_dir))


TOP_CITIES_SQL = "WITH " + SQL_CURRENT + """,
n AS (SELECT """ + sql_normal("state") + " AS state, " + sql_normal("city") + """ AS city FROM cur),
c AS (SELECT state, city, count(*) AS breweries FROM n WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY ALL),
r AS (SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY breweries DESC, city) AS INTEGER) AS rank,
             city, breweries FROM c)
SELECT * FROM r WHERE rank <= 5"""


def top_cities_per_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k cities with the most current breweries per state."""
    return D.top_cities_per_state(current(spark, data_dir), k)


TYPE_SHARE_SQL = "WITH " + SQL_CURRENT + """,
n AS (SELECT """ + sql_normal("state") + " AS state, " + sql_normal("brewery_type") + """ AS brewery_type FROM cur),
c AS (SELECT state, brewery_type, count(*) AS breweries FROM n WHERE state IS NOT NULL GROUP BY ALL)
SELECT state, brewery_type, breweries, breweries / sum(breweries) OVER (PARTITION BY state) AS share FROM c"""


def type_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's share of the current breweries per state."""
    return D.type_share_by_state(current(spark, data_dir))


BREWERIES_IN_STATE_SQL = "WITH " + SQL_CURRENT + """
SELECT id, name, city, brewery_type, longitude, latitude FROM cur
WHERE """ + sql_key("state") + " = " + sql_key("'Calvessa'")

CURRENT_BY_STATE_KEY = "state_key"


def store_current_by_state(spark: SparkSession, data_dir: str, path: str) -> str:
    """Store the current directory partitioned by the normalised state key."""
    cur = current(spark, data_dir).withColumn(CURRENT_BY_STATE_KEY, normal_key(F.col("state")))
    return write_partitioned(cur, path, CURRENT_BY_STATE_KEY)


def breweries_in_state(spark: SparkSession, data_dir: str, state: str = "Calvessa") -> DataFrame:
    """Current breweries of one state, read from state-partitioned storage (one partition only)."""
    path = store_current_by_state(spark, data_dir, new_work_path(spark, "current-by-state"))
    key = spark.range(1).select(normal_key(F.lit(state)).alias("k")).first().k
    stored = read_parquet(spark, path)
    return stored.where(F.col(CURRENT_BY_STATE_KEY) == key).select(
        "id", "name", "city", "brewery_type", "longitude", "latitude")


TYPE_MIX_TREND_SQL = _SQL_RUN_COUNTS + """,
c AS (SELECT rc.run_id, i.logical_date, rc.brewery_type, sum(rc.breweries) AS breweries
      FROM rc JOIN info2 i USING (run_id) WHERE i.complete GROUP BY ALL)
SELECT run_id, logical_date, brewery_type, CAST(breweries AS BIGINT) AS breweries,
       breweries / sum(breweries) OVER (PARTITION BY run_id) AS share FROM c"""


def type_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each normalised type in every complete run."""
    return H.type_mix_trend(feed(spark, data_dir), runs(spark, data_dir))


COVERAGE_GAPS_SQL = "WITH " + SQL_CURRENT + """,
n AS (SELECT """ + sql_normal("state") + " AS ns, " + sql_normal("brewery_type") + """ AS nt FROM cur),
s AS (SELECT ns, count(*) AS breweries,
             count(*) FILTER (WHERE nt IN (SELECT type_code FROM type_codes WHERE is_operating)) AS operating
      FROM n GROUP BY ns)
SELECT g.state, g.country, coalesce(s.breweries, 0) AS breweries
FROM geo_areas g LEFT JOIN s ON s.ns = """ + sql_normal("g.state") + """
WHERE coalesce(s.operating, 0) = 0"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known states without a current brewery of an operating type."""
    return D.coverage_gaps(current(spark, data_dir), read_table(spark, data_dir, "type_codes"),
                           read_table(spark, data_dir, "geo_areas"))


ADDRESS_CHANGES_SQL = "WITH " + SQL_APPEARANCES + """,
seq AS (
  SELECT *, row_number() OVER w AS k, """ + ", ".join(
    f"lag({c}) OVER w AS prev_{c}" for c in H.LOCATION_FIELDS) + """
  FROM app WINDOW w AS (PARTITION BY id ORDER BY started_at, run_id)),
long AS (
  SELECT id, run_id, started_at,
         unnest([""" + ", ".join(f"'{c}'" for c in H.LOCATION_FIELDS) + """]) AS field,
         unnest([""" + ", ".join(f"prev_{c}" for c in H.LOCATION_FIELDS) + """]) AS old_value,
         unnest([""" + ", ".join(H.LOCATION_FIELDS) + """]) AS new_value
  FROM seq WHERE k > 1)
SELECT * FROM long WHERE old_value IS DISTINCT FROM new_value"""


def address_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brewery and run, the location fields that changed since its previous appearance."""
    return H.address_change_log(feed(spark, data_dir), runs(spark, data_dir))
