"""Data-quality jobs: rule checks, quarantine, profiles, repeats, lateness, spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import valid_point
from strata.functions.text import (is_blank, normal_text, parse_number, phone_digits,
                                   strip_space, website_host, with_normal_lookup)
from strata.schema import SOURCE_FIELDS

RULES = ["bad_coordinates", "unknown_state", "unknown_type"]


def bad_coordinates(lon: Column, lat: Column) -> Column:
    """One coordinate present without the other, or a present pair that is not a usable point."""
    lon_p, lat_p = ~is_blank(lon), ~is_blank(lat)
    x, y = parse_number(lon), parse_number(lat)
    pair_bad = (x.isNull() | y.isNull() | ~y.between(-90.0, 90.0) | ~x.between(-180.0, 180.0)
                | ((x == 0.0) & (y == 0.0)))
    return F.when(lon_p != lat_p, True).when(lon_p & lat_p, F.coalesce(pair_bad, F.lit(True))).otherwise(False)


def with_reasons(feed: DataFrame, type_codes: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Each row with `reasons`: the rules it breaks, in alphabetical order."""
    n = with_normal_lookup(feed, ["brewery_type", "state"])
    types = type_codes.select(F.col("type_code").alias("__t"), F.lit(True).alias("__known_type"))
    states = geo_areas.select(normal_text(F.col("state")).alias("__s")).distinct().withColumn(
        "__known_state", F.lit(True))
    n = n.join(types, F.col("n_brewery_type") == F.col("__t"), "left").join(states, F.col("n_state") == F.col("__s"), "left")
    reasons = F.array(
        F.when(bad_coordinates(F.col("longitude"), F.col("latitude")), F.lit("bad_coordinates")),
        F.when(F.col("__known_state").isNull(), F.lit("unknown_state")),
        F.when(F.col("__known_type").isNull(), F.lit("unknown_type")),
    )
    return n.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull())).select(
        *feed.columns, "reasons")


def record_validation(feed: DataFrame, type_codes: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Per landed record: whether it is valid and which rules it breaks."""
    r = with_reasons(feed, type_codes, geo_areas)
    return r.select("run_id", "page", "pos", "id", (F.size("reasons") == 0).alias("is_valid"), "reasons")


def split_quarantine(feed: DataFrame, type_codes: DataFrame, geo_areas: DataFrame):
    """(clean rows, quarantined rows with reasons); together exactly the input rows."""
    r = with_reasons(feed, type_codes, geo_areas)
    clean = r.where(F.size("reasons") == 0).drop("reasons")
    bad = r.where(F.size("reasons") > 0)
    return clean, bad


def quarantine_counts(checked: DataFrame) -> DataFrame:
    """Per run, clean and quarantined row counts (input must carry `reasons`)."""
    return checked.groupBy("run_id").agg(
        F.count_if(F.size("reasons") == 0).alias("clean_rows"),
        F.count_if(F.size("reasons") > 0).alias("quarantined_rows"))


def data_quality_report(feed: DataFrame, fields=SOURCE_FIELDS) -> DataFrame:
    """Per run and source field: rows, nulls, blanks and distinct non-null values."""
    long = feed.select("run_id", *fields).unpivot("run_id", list(fields), "field", "value")
    return long.groupBy("run_id", "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").isNotNull() & (strip_space(F.col("value")) == "")).alias("blanks"),
        F.countDistinct("value").alias("distinct_values"))


def duplicate_row_report(feed: DataFrame) -> DataFrame:
    """Per run: rows, distinct rows, distinct ids and ids listed more than once."""
    copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("n"))
    rows = copies.groupBy("run_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    ids = feed.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("n")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("distinct_ids"), F.count_if(F.col("n") > 1).alias("repeated_ids"))
    return rows.join(ids, "run_id").select(
        "run_id", F.col("rows").cast("long"), "distinct_rows", "distinct_ids", "repeated_ids")


def delay_seconds(landed_at: Column, started_at: Column) -> Column:
    """Whole seconds from run start to landing, rounded down."""
    micros = F.unix_micros(landed_at) - F.unix_micros(started_at)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def late_row_report(feed: DataFrame, runs: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per run: rows, rows landed more than a day after the run started, and the largest delay."""
    micros = F.unix_micros("landed_at") - F.unix_micros("started_at")
    j = feed.select("run_id", "landed_at").join(runs.select("run_id", "started_at"), "run_id")
    return j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(micros > late_after_seconds * 1_000_000).alias("late_rows"),
        F.floor(F.max(micros) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))


def state_normalization(feed: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Every raw spelling of state and state_province, with its canonical state and row count."""
    raw = (feed.select(F.lit("state").alias("source_column"), F.col("state").alias("raw_value"))
           .unionByName(feed.select(F.lit("state_province").alias("source_column"),
                                    F.col("state_province").alias("raw_value")))
           .where(F.col("raw_value").isNotNull())
           .groupBy("source_column", "raw_value").agg(F.count(F.lit(1)).alias("rows")))
    raw = raw.withColumns({"__n": normal_text(F.col("raw_value")),
                           "__code": F.upper(strip_space(F.col("raw_value")))})
    by_name = geo_areas.select(normal_text(F.col("state")).alias("__gn"), F.col("state").alias("__by_name"))
    by_code = geo_areas.select(F.col("state_code").alias("__gc"), F.col("state").alias("__by_code"))
    j = raw.join(by_name, F.col("__n") == F.col("__gn"), "left").join(by_code, F.col("__code") == F.col("__gc"), "left")
    return j.select("source_column", "raw_value",
                    F.coalesce("__by_name", "__by_code").alias("canonical_state"), "rows")


def contact_normalization(snapshot: DataFrame) -> DataFrame:
    """Per brewery: ten-digit phone, website host and trimmed postal code."""
    pc = strip_space(F.col("postal_code"))
    return snapshot.select("id", phone_digits(F.col("phone")).alias("phone_digits"),
                           website_host(F.col("website_url")).alias("website_host"),
                           F.when(pc != "", pc).alias("postal_code"))


def coordinate_class(lon_text: Column, lat_text: Column) -> Column:
    """'missing', 'invalid' or 'valid' for a pair of coordinate texts."""
    x, y = parse_number(lon_text), parse_number(lat_text)
    missing = is_blank(lon_text) & is_blank(lat_text)
    return F.when(missing, "missing").when(
        is_blank(lon_text) | is_blank(lat_text) | ~F.coalesce(valid_point(y, x), F.lit(False)), "invalid"
    ).otherwise("valid")


def in_box(lat: Column, lon: Column, box_prefix: str = "") -> Column:
    """True when the point lies in the box given by the `min_`/`max_` columns (edges inside)."""
    p = box_prefix
    return (lat.between(F.col(f"{p}min_latitude"), F.col(f"{p}max_latitude"))
            & lon.between(F.col(f"{p}min_longitude"), F.col(f"{p}max_longitude")))


def coordinate_quality(current_text: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Per normalised state: breweries with valid, missing or invalid coordinates, and
    valid points outside their own state's box."""
    c = current_text.select("id", "state", "longitude", "latitude")
    c = with_normal_lookup(c, ["state"]).withColumns({
        "cls": coordinate_class(F.col("longitude"), F.col("latitude")),
        "x": parse_number(F.col("longitude")), "y": parse_number(F.col("latitude"))})
    boxes = geo_areas.select(normal_text(F.col("state")).alias("g_state"), "min_latitude", "max_latitude",
                             "min_longitude", "max_longitude")
    j = c.join(boxes, c.n_state == boxes.g_state, "left")
    outside = (F.col("cls") == "valid") & F.col("g_state").isNotNull() & ~in_box(F.col("y"), F.col("x"))
    return j.groupBy(F.col("n_state").alias("state")).agg(
        F.count(F.lit(1)).alias("breweries"),
        F.count_if(F.col("cls") == "valid").alias("valid"),
        F.count_if(F.col("cls") == "missing").alias("missing"),
        F.count_if(F.col("cls") == "invalid").alias("invalid"),
        F.count_if(outside).alias("outside_box"))


def website_domain_groups(current: DataFrame) -> DataFrame:
    """Website hosts shared by at least two current breweries, with their ids in order."""
    h = current.select("id", website_host(F.col("website_url")).alias("website_host")).where(
        F.col("website_host").isNotNull())
    g = h.groupBy("website_host").agg(F.countDistinct("id").alias("breweries"),
                                      F.array_sort(F.collect_set("id")).alias("ids"))
    return g.where(F.col("breweries") >= 2)


def city_normalization(feed: DataFrame) -> DataFrame:
    """Every raw spelling of city within each normalised state, with the group's canonical
    spelling (its most frequent raw spelling, ties to the smallest) and row counts."""
    raw = feed.where(F.col("city").isNotNull()).groupBy("state", "city").agg(F.count(F.lit(1)).alias("rows"))
    n = with_normal_lookup(raw, ["state", "city"]).where(F.col("n_city").isNotNull())
    spellings = n.groupBy("n_state", "n_city", F.col("city").alias("raw_value")).agg(
        F.sum("rows").cast("long").alias("rows"))
    best = spellings.groupBy(F.col("n_state").alias("b_state"), F.col("n_city").alias("b_city")).agg(
        F.min(F.struct(F.negative("rows").alias("r"), F.col("raw_value").alias("v"))).alias("best"))
    j = spellings.join(best, F.col("n_state").eqNullSafe(F.col("b_state")) & (F.col("n_city") == F.col("b_city")))
    return j.select(F.col("n_state").alias("state"), "raw_value", F.col("best.v").alias("canonical_city"), "rows")
