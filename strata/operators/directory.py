"""Reports over the current directory (active breweries of the current snapshot).

Values are grouped by their normal form (NFC, trimmed, inner white space
collapsed, lower case, '' as null), so spelling variants of one state or type
fall into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.geo import valid_point
from strata.functions.text import normal_key, normal_text, phone_digits, strip_space, tidy_text, website_host, with_normal_lookup
from strata.operators.quality import state_normalization
from strata.operators.spatial import repair_coordinates

# The twelve brewery type codes, in the column order of the state-by-type layout.
TYPE_COLUMNS = ["micro", "nano", "regional", "brewpub", "large", "planning", "bar",
                "contract", "proprietor", "closed", "taproom", "location"]


def with_normal(df: DataFrame, *cols: str) -> DataFrame:
    """Add `n_<col>`, the normal form of each column, computed once per distinct spelling."""
    return with_normal_lookup(df, list(cols))


def type_state_grid(current: DataFrame, type_codes: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Current breweries for every known type and every known state, zeros included.

    The type list is gathered into one array (it is a fixed reference list) and
    exploded against each state, then the counts are joined to the grid.
    """
    counts = (with_normal(current, "brewery_type", "state")
              .groupBy("n_brewery_type", "n_state").agg(F.count(F.lit(1)).alias("breweries")))
    codes = type_codes.agg(F.collect_set("type_code").alias("codes")).withColumn("__k", F.lit(1))
    states = geo_areas.select("state", "country", normal_text(F.col("state")).alias("g_state"),
                              F.lit(1).alias("__k"))
    grid = states.join(codes, "__k").select("state", "country", "g_state", F.explode("codes").alias("type_code"))
    j = grid.join(counts, (F.col("type_code") == F.col("n_brewery_type")) & (F.col("g_state") == F.col("n_state")),
                  "left")
    return j.select("type_code", "state", "country",
                    F.coalesce("breweries", F.lit(0)).cast("long").alias("breweries"))


def state_type_pivot(current: DataFrame, types=TYPE_COLUMNS) -> DataFrame:
    """One row per normalised state, one count column per type plus `other`."""
    n = with_normal(current, "brewery_type", "state")
    bucket = F.when(F.col("n_brewery_type").isin(types), F.col("n_brewery_type")).otherwise("other")
    wide = (n.withColumn("bucket", bucket).groupBy(F.col("n_state").alias("state"))
            .pivot("bucket", list(types) + ["other"]).agg(F.count(F.lit(1))))
    return wide.select("state", *[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(t)
                                  for t in list(types) + ["other"]])


def geo_rollup(current: DataFrame) -> DataFrame:
    """Breweries by country, state and city with subtotals at every level and a grand total."""
    n = with_normal(current, "country", "state", "city")
    r = (n.rollup(F.col("n_country").alias("country"), F.col("n_state").alias("state"),
                  F.col("n_city").alias("city"))
         .agg(F.count(F.lit(1)).alias("breweries"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return r.select(level.cast("int").alias("level"), "country", "state", "city", "breweries")


def top_cities_per_state(current: DataFrame, k: int = 5) -> DataFrame:
    """The k cities with the most current breweries in each state (ties by city name)."""
    n = with_normal(current, "state", "city").where(
        F.col("n_state").isNotNull() & F.col("n_city").isNotNull())
    counts = n.groupBy(F.col("n_state").alias("state"), F.col("n_city").alias("city")).agg(
        F.count(F.lit(1)).alias("breweries"))
    w = Window.partitionBy("state").orderBy(F.desc("breweries"), F.asc("city"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("state", "rank", "city", "breweries"))


def type_share_by_state(current: DataFrame) -> DataFrame:
    """Each type's share of the current breweries of each state."""
    n = with_normal(current, "state", "brewery_type").where(F.col("n_state").isNotNull())
    counts = n.groupBy(F.col("n_state").alias("state"), F.col("n_brewery_type").alias("brewery_type")).agg(
        F.count(F.lit(1)).alias("breweries"))
    totals = counts.groupBy("state").agg(F.sum("breweries").alias("total"))
    return counts.join(totals, "state").select(
        "state", "brewery_type", "breweries", (F.col("breweries") / F.col("total")).alias("share"))


def state_lookup_key(c) -> F.Column:
    """The key a state is stored and looked up under: NFC, trimmed, lower case."""
    return normal_key(c)


def coverage_gaps(current: DataFrame, type_codes: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Known states with no current brewery of an operating type, and their total breweries."""
    operating = type_codes.where("is_operating").select(F.col("type_code").alias("n_brewery_type"),
                                                        F.lit(True).alias("op"))
    n = with_normal(current, "brewery_type", "state").join(operating, "n_brewery_type", "left")
    per_state = n.groupBy("n_state").agg(F.count(F.lit(1)).alias("breweries"),
                                         F.count_if(F.col("op").isNotNull()).alias("operating"))
    states = geo_areas.select("state", "country", normal_text(F.col("state")).alias("n_state"))
    j = states.join(per_state, "n_state", "left")
    return j.where(F.coalesce("operating", F.lit(0)) == 0).select(
        "state", "country", F.coalesce("breweries", F.lit(0)).cast("long").alias("breweries"))


def clean_directory(listings: DataFrame, type_codes: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Every current brewery in one canonical, checked form; no listing is dropped.

    Input: current breweries, all fields as text. What is not recognised becomes null:
    a type that is no known code, a state that neither `state` nor `state_province`
    names, a phone number without ten digits, a location that is no usable point.
    Swapped and comma-decimal coordinates are recovered if the state proves them.
    A country follows from the state where there is one.
    """
    rows = listings.select("id", "name", "brewery_type", "city", "state", "state_province", "country", "postal_code",
                           "phone", "website_url", "longitude", "latitude").checkpoint()
    # Values with few spellings are looked up once per spelling.
    spellings = state_normalization(rows, geo_areas).groupBy("source_column", "raw_value").agg(F.min("canonical_state").alias("known"))
    for column in ("state", "state_province"):
        known = spellings.where(F.col("source_column") == column).select(F.col("raw_value").alias("spelling"), F.col("known").alias(f"by_{column}"))
        rows = rows.join(known, F.col(column) == F.col("spelling"), "left").drop("spelling")
    rows = with_normal(rows.withColumn("state", F.coalesce("by_state", "by_state_province")), "brewery_type", "country")
    types = type_codes.select(F.col("type_code").alias("known_type")).distinct()
    of_state = geo_areas.groupBy(F.col("state").alias("area")).agg(F.min("country").alias("state_country"))
    by_name = geo_areas.groupBy(normal_text("country").alias("country_name")).agg(F.min("country").alias("named_country"))
    rows = (rows.join(types, F.col("n_brewery_type") == F.col("known_type"), "left")
            .join(of_state, F.col("state") == F.col("area"), "left")
            .join(by_name, F.col("n_country") == F.col("country_name"), "left"))
    postal_code = strip_space("postal_code")
    clean = rows.select(
        "id", tidy_text("name").alias("name"), F.col("known_type").alias("brewery_type"), tidy_text("city").alias("city"), "state",
        F.coalesce("state_country", "named_country").alias("country"), F.when(postal_code != "", postal_code).alias("postal_code"),
        phone_digits("phone").alias("phone_digits"), website_host("website_url").alias("website_host"), "longitude", "latitude")
    kept = [c for c in clean.columns if c not in ("id", "longitude", "latitude")]
    placed = repair_coordinates(clean, geo_areas, keep=kept)
    usable = valid_point(F.col("latitude"), F.col("longitude"))
    return placed.select("id", *kept, *(F.when(usable, F.col(c)).alias(c) for c in ("longitude", "latitude")))
