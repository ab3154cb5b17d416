"""Data-quality jobs over the landed feed and the current directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.jobs.common import (SQL_CURRENT, SQL_CURRENT_TEXT, current, feed, runs, sql_blank, sql_normal,
                                sql_number, sql_strip, sql_valid_point)
from strata.operators import history as H
from strata.operators import quality as Q
from strata.schema import FEED_SCHEMA, SOURCE_FIELDS
from strata.sources.files import read_parquet
from strata.session import new_work_path, read_table
from strata.sources.sinks import write_partitioned


def _reasons_sql(src: str) -> str:
    lon, lat = sql_number("f.longitude"), sql_number("f.latitude")
    lon_p, lat_p = f"NOT {sql_blank('f.longitude')}", f"NOT {sql_blank('f.latitude')}"
    bad = (f"CASE WHEN ({lon_p}) <> ({lat_p}) THEN true WHEN ({lon_p}) AND ({lat_p}) THEN "
           f"coalesce(({lon}) IS NULL OR ({lat}) IS NULL OR ({lat}) NOT BETWEEN -90 AND 90 "
           f"OR ({lon}) NOT BETWEEN -180 AND 180 OR (({lat}) = 0 AND ({lon}) = 0), true) ELSE false END")
    return f"""
WITH st AS (SELECT DISTINCT {sql_normal('state')} AS s FROM geo_areas),
r AS (
  SELECT f.*, list_filter([
      CASE WHEN {bad} THEN 'bad_coordinates' END,
      CASE WHEN {sql_normal('f.state')} IS NULL OR {sql_normal('f.state')} NOT IN (SELECT s FROM st)
           THEN 'unknown_state' END,
      CASE WHEN {sql_normal('f.brewery_type')} IS NULL
                OR {sql_normal('f.brewery_type')} NOT IN (SELECT type_code FROM type_codes)
           THEN 'unknown_type' END], lambda x: x IS NOT NULL) AS reasons
  FROM {src} f)"""


RECORD_VALIDATION_SQL = _reasons_sql("brewery_feed") + """
SELECT run_id, page, pos, id, len(reasons) = 0 AS is_valid, reasons FROM r"""


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed record: whether it is valid and which rules it breaks."""
    return Q.record_validation(feed(spark, data_dir), read_table(spark, data_dir, "type_codes"),
                               read_table(spark, data_dir, "geo_areas"))


QUARANTINE_SQL = _reasons_sql("brewery_feed") + """
SELECT * FROM r WHERE len(reasons) > 0"""


def quarantine_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Split the feed into clean and quarantined tables (with reasons); return the quarantined.

    Both are folders of one table, `is_clean=true` and `is_clean=false`, written in a
    single pass and partitioned by run within; the per-run counts lie alongside.
    """
    root = root or new_work_path(spark, "quarantine")
    checked = Q.with_reasons(feed(spark, data_dir), read_table(spark, data_dir, "type_codes"),
                             read_table(spark, data_dir, "geo_areas"))
    schema = T.StructType(FEED_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType())),
                                                T.StructField("is_clean", T.BooleanType())])
    (checked.withColumn("is_clean", F.size("reasons") == 0).hint("rebalance", "is_clean", "run_id")
     .write.partitionBy("is_clean", "run_id").parquet(f"{root}/checked"))
    stored = spark.read.schema(schema).parquet(f"{root}/checked").select(*schema.fieldNames())
    write_partitioned(Q.quarantine_counts(stored.drop("is_clean")), f"{root}/counts")
    return stored.where("NOT is_clean").drop("is_clean")


DATA_QUALITY_SQL = """
WITH long AS (
  SELECT run_id, unnest([""" + ", ".join(f"'{c}'" for c in SOURCE_FIELDS) + """]) AS field,
         unnest([""" + ", ".join(SOURCE_FIELDS) + """]) AS value
  FROM brewery_feed)
SELECT run_id, field, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND """ + sql_strip("value") + """ = '') AS blanks,
       count(DISTINCT value) AS distinct_values
FROM long GROUP BY ALL"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and source field: rows, nulls, blanks and distinct values."""
    return Q.data_quality_report(feed(spark, data_dir))


DUPLICATE_ROWS_SQL = """
WITH r AS (SELECT run_id, count(*) AS rows FROM brewery_feed GROUP BY run_id),
d AS (SELECT run_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM brewery_feed) GROUP BY run_id),
i AS (SELECT run_id, count(*) AS distinct_ids, count(*) FILTER (WHERE n > 1) AS repeated_ids
      FROM (SELECT run_id, id, count(*) AS n FROM brewery_feed GROUP BY ALL) GROUP BY run_id)
SELECT run_id, rows, distinct_rows, distinct_ids, repeated_ids FROM r JOIN d USING (run_id) JOIN i USING (run_id)"""


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, distinct rows, distinct ids and ids listed more than once."""
    return Q.duplicate_row_report(feed(spark, data_dir))


LATE_ROWS_SQL = """
WITH d AS (SELECT f.run_id, epoch_us(f.landed_at) - epoch_us(r.started_at) AS us
           FROM brewery_feed f JOIN extract_runs r USING (run_id))
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE us > 86400000000) AS late_rows,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY run_id"""


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, rows landed more than a day late, and the largest delay."""
    return Q.late_row_report(feed(spark, data_dir), runs(spark, data_dir))


STATE_NORMALIZATION_SQL = """
WITH raw AS (
  SELECT 'state' AS source_column, state AS raw_value, count(*) AS rows FROM brewery_feed
  WHERE state IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'state_province', state_province, count(*) FROM brewery_feed
  WHERE state_province IS NOT NULL GROUP BY ALL),
g AS (SELECT state, state_code, """ + sql_normal("state") + """ AS n FROM geo_areas)
SELECT source_column, raw_value, coalesce(
         (SELECT state FROM g WHERE g.n = """ + sql_normal("raw_value") + """),
         (SELECT state FROM g WHERE g.state_code = upper(""" + sql_strip("raw_value") + """))) AS canonical_state,
       rows
FROM raw"""


def state_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of state and state_province with its canonical state."""
    return Q.state_normalization(feed(spark, data_dir), read_table(spark, data_dir, "geo_areas"))


CONTACT_NORMALIZATION_SQL = "WITH " + SQL_CURRENT + """,
p AS (SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS d, website_url AS u, postal_code FROM snap),
q AS (SELECT id, CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END AS d, u, postal_code FROM p)
SELECT id, CASE WHEN length(d) = 10 THEN d END AS phone_digits,
       CASE WHEN strpos(u, '://') > 0 THEN
         regexp_replace(lower(split_part(substr(u, strpos(u, '://') + 3), '/', 1)), '^www\\.', '') END
         AS website_host,
       nullif(""" + sql_strip("postal_code") + """, '') AS postal_code
FROM q"""


def contact_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brewery of the snapshot: ten-digit phone, website host, trimmed postal code."""
    return Q.contact_normalization(H.current_rows_text(feed(spark, data_dir), runs(spark, data_dir), ["phone", "website_url", "postal_code"]))


def _class_sql(lon: str, lat: str) -> str:
    x, y = sql_number(lon), sql_number(lat)
    return (f"CASE WHEN {sql_blank(lon)} AND {sql_blank(lat)} THEN 'missing' "
            f"WHEN {sql_blank(lon)} OR {sql_blank(lat)} OR NOT coalesce({sql_valid_point(y, x)}, false) "
            f"THEN 'invalid' ELSE 'valid' END")


COORDINATE_QUALITY_SQL = "WITH " + SQL_CURRENT_TEXT + """,
c AS (SELECT id, """ + sql_normal("state") + """ AS st, """ + _class_sql("longitude", "latitude") + """ AS cls,
             """ + sql_number("longitude") + " AS x, " + sql_number("latitude") + """ AS y
      FROM cur_text WHERE is_active),
g AS (SELECT """ + sql_normal("state") + """ AS gs, * EXCLUDE (state) FROM geo_areas)
SELECT st AS state, count(*) AS breweries, count(*) FILTER (WHERE cls = 'valid') AS valid,
       count(*) FILTER (WHERE cls = 'missing') AS missing, count(*) FILTER (WHERE cls = 'invalid') AS invalid,
       count(*) FILTER (WHERE cls = 'valid' AND g.gs IS NOT NULL AND NOT (y BETWEEN min_latitude AND max_latitude
                        AND x BETWEEN min_longitude AND max_longitude)) AS outside_box
FROM c LEFT JOIN g ON c.st = g.gs GROUP BY st"""


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: current breweries with valid, missing, invalid or out-of-state coordinates."""
    text = H.active(H.current_rows_text(feed(spark, data_dir), runs(spark, data_dir), ["state", "longitude", "latitude"]))
    return Q.coordinate_quality(text, read_table(spark, data_dir, "geo_areas"))


WEBSITE_GROUPS_SQL = "WITH " + SQL_CURRENT + """,
h AS (SELECT id, CASE WHEN strpos(website_url, '://') > 0 THEN
        regexp_replace(lower(split_part(substr(website_url, strpos(website_url, '://') + 3), '/', 1)), '^www\\.', '')
        END AS website_host FROM cur)
SELECT website_host, count(DISTINCT id) AS breweries, list_sort(list(DISTINCT id)) AS ids
FROM h WHERE website_host IS NOT NULL GROUP BY website_host HAVING count(DISTINCT id) >= 2"""


def website_domain_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website hosts shared by two or more current breweries, with their ids."""
    return Q.website_domain_groups(current(spark, data_dir))


CITY_NORMALIZATION_SQL = """
WITH s AS (SELECT """ + sql_normal("state") + " AS state, " + sql_normal("city") + """ AS nc, city AS raw_value,
                  count(*) AS rows
           FROM brewery_feed WHERE city IS NOT NULL GROUP BY ALL),
s2 AS (SELECT * FROM s WHERE nc IS NOT NULL),
b AS (SELECT state, nc, arg_min(raw_value, (-rows, raw_value)) AS canonical_city FROM s2 GROUP BY ALL)
SELECT s2.state, s2.raw_value, b.canonical_city, s2.rows
FROM s2 JOIN b ON s2.state IS NOT DISTINCT FROM b.state AND s2.nc = b.nc"""


def city_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city spellings per normalised state with their canonical spelling."""
    return Q.city_normalization(feed(spark, data_dir))
