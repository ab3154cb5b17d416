"""Table access and SQL fragments shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import current_directory, run_info
from strata.session import read_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed (`brewery_feed`)."""
    return read_table(spark, data_dir, "brewery_feed")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extraction run log (`extract_runs`)."""
    return read_table(spark, data_dir, "extract_runs")


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw API responses (`api_pages`), one row per request."""
    return read_table(spark, data_dir, "api_pages")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active breweries of the current snapshot."""
    return current_directory(feed(spark, data_dir), runs(spark, data_dir))


def latest_feed_run(spark: SparkSession, data_dir: str) -> int:
    """The run started last among the runs holding feed rows (one row per run is read back)."""
    info = run_info(feed(spark, data_dir), runs(spark, data_dir))
    return int(info.orderBy(F.desc("started_at"), F.desc("run_id")).select("run_id").first().run_id)


# SQL fragments (DuckDB dialect) for the reference queries.

def sql_normal(x: str) -> str:
    """Normal value: NFC, trimmed, inner white space collapsed, lower case, '' as null."""
    return f"nullif(lower(trim(regexp_replace(nfc_normalize({x}), '\\s+', ' ', 'g'))), '')"


def sql_key(x: str) -> str:
    """NFC, trimmed and lower case, '' as null."""
    return f"nullif(lower(regexp_replace(nfc_normalize({x}), '^\\s+|\\s+$', '', 'g')), '')"


def sql_strip(x: str) -> str:
    """Text without leading and trailing white space."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def sql_number(x: str) -> str:
    """A decimal or exponent number parsed from text, else null."""
    t = sql_strip(x)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def sql_blank(x: str) -> str:
    """True when the text is null or empty after trimming."""
    return f"({x} IS NULL OR {sql_strip(x)} = '')"


def sql_valid_point(lat: str, lon: str) -> str:
    """A usable location: both present, in range, not (0, 0)."""
    return (f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} BETWEEN -90 AND 90 "
            f"AND {lon} BETWEEN -180 AND 180 AND NOT ({lat} = 0 AND {lon} = 0))")


SOURCE_COLS = ("id, name, brewery_type, address_1, address_2, address_3, city, state_province, "
               "postal_code, country, longitude, latitude, phone, website_url, state, street")
ATTR_COLS = SOURCE_COLS.replace("id, ", "", 1)

# Runs holding feed rows, their completeness and whether they started no earlier
# than the latest complete run; then each brewery's newest row.
SQL_RUN_INFO = """
present AS (SELECT DISTINCT run_id FROM brewery_feed),
info AS (
  SELECT r.run_id, r.logical_date, r.started_at,
         json_extract_string(r.conf, '$.max_pages') IS NULL AS complete
  FROM extract_runs r JOIN present USING (run_id)),
info2 AS (
  SELECT *, started_at >= (SELECT max(started_at) FROM info WHERE complete) AS recent FROM info)"""

SQL_CURRENT_TEXT = SQL_RUN_INFO + """,
ranked AS (
  SELECT f.*, i.started_at,
         bool_or(i.recent) OVER (PARTITION BY f.id) AS is_active,
         row_number() OVER (PARTITION BY f.id ORDER BY i.started_at DESC, f.landed_at DESC,
                            f.page DESC, f.pos DESC) AS rn
  FROM brewery_feed f JOIN info2 i USING (run_id)),
cur_text AS (SELECT """ + SOURCE_COLS + """, run_id AS last_run_id, is_active FROM ranked WHERE rn = 1)"""

SQL_CURRENT = SQL_CURRENT_TEXT + """,
snap AS (
  SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
         """ + sql_number("longitude") + """ AS longitude, """ + sql_number("latitude") + """ AS latitude,
         phone, website_url, state, street, last_run_id, is_active FROM cur_text),
cur AS (SELECT * FROM snap WHERE is_active)"""

# Each brewery's row per run (latest landed), with the run's start and completeness.
SQL_APPEARANCES = SQL_RUN_INFO + """,
per_run AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.id, f.run_id ORDER BY f.landed_at DESC, f.page DESC,
                                 f.pos DESC) AS rk
  FROM brewery_feed f),
app AS (
  SELECT p.* EXCLUDE (rk), i.started_at, i.logical_date, i.complete
  FROM per_run p JOIN info2 i USING (run_id) WHERE p.rk = 1)"""

SQL_DEFAULT_RUN = ("(SELECT r.run_id FROM extract_runs r WHERE r.run_id IN (SELECT run_id FROM brewery_feed) "
                   "ORDER BY r.started_at DESC, r.run_id DESC LIMIT 1)")
