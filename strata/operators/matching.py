"""Entity matching: duplicate listings, their clusters, and near-identical names.

Pairs come only from equi-joins on a shared key (same city and name, same
phone, same rare part of a name). For exact keys every joined pair is an
answer, so the work is the size of the output; near-duplicate names meet only
where they share one of their rarest parts, and are then compared in full. Clusters avoid pairs
altogether by linking each key group to its smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_blank, normal_text, parse_number, phone_digits, with_normal_lookup
from strata.operators.components import connected_components
from strata.schema import ATTRIBUTE_FIELDS


def match_keys(current: DataFrame) -> DataFrame:
    """`id, city_key, name_key, phone_key` for matching listings."""
    name = F.regexp_replace(normal_text(F.col("name")), " llc$", "")
    keyed = with_normal_lookup(current.select("id", "name", "city", "phone"), ["city"])
    return keyed.select("id", F.col("n_city").alias("city_key"),
                        F.when(name != "", name).alias("name_key"),
                        phone_digits(F.col("phone")).alias("phone_key"))


def _keyed(keys: DataFrame, cols: list[str]) -> DataFrame:
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return keys.select("id", *cols).where(present)


def _pairs_on(keys: DataFrame, cols: list[str], rule: str) -> DataFrame:
    k = _keyed(keys, cols)
    a = k.select(F.col("id").alias("id_a"), *cols)
    b = k.select(F.col("id").alias("id_b"), *cols)
    return a.join(b, cols).where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b", F.lit(rule).alias("rule"))


def _star_edges(keys: DataFrame, cols: list[str]) -> DataFrame:
    """Link every member of a key group to the group's smallest id (linear in group size)."""
    k = _keyed(keys, cols)
    hub = k.groupBy(*cols).agg(F.min("id").alias("hub"))
    return k.join(hub, cols).where(F.col("id") != F.col("hub")).select(
        F.col("id").alias("src"), F.col("hub").alias("dst"))


def duplicate_candidates(current: DataFrame) -> DataFrame:
    """Pairs of listings in one city with the same normal name, or with the same phone."""
    keys = match_keys(current).checkpoint(eager=True)
    by_name = _pairs_on(keys, ["city_key", "name_key"], "name")
    by_phone = _pairs_on(keys, ["phone_key"], "phone")
    both = by_name.unionByName(by_phone).groupBy("id_a", "id_b").agg(F.collect_set("rule").alias("rules"))
    return both.select("id_a", "id_b", F.when(F.size("rules") > 1, "both").otherwise(F.element_at("rules", 1)).alias("rule"))


def entity_clusters(current: DataFrame) -> DataFrame:
    """Connected groups of ids linked by duplicate candidate pairs: cluster id and size per id.

    The pairs' graph has the same components as a star per shared key (every
    member linked to its group's smallest id), which is linear in group size, so
    clusters are computed from those stars rather than from all pairs.
    """
    keys = match_keys(current).checkpoint(eager=True)
    edges = _star_edges(keys, ["city_key", "name_key"]).unionByName(_star_edges(keys, ["phone_key"]))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("vertex").alias("id"), F.col("label").alias("cluster_id"),
                                              "cluster_size")


#: Fields in which a gap of the newest listing is filled from the brewery's other listings.
FILLED_FIELDS = ["brewery_type", "phone", "website_url"]


def golden_directory(listings: DataFrame) -> DataFrame:
    """One record per real brewery: duplicate listings merged, gaps filled from one another.

    Input: current listings as `newest_versions` gives them. Listings of one entity (see
    `entity_clusters`) become one row, named by the smallest id. Its values are those of
    the newest listing, except that type, phone and website come from the newest
    listing that has one. Only greatest values and the ids travel, so an entity with very
    many listings is combined before the shuffle.
    """
    listings = listings.select("id", "newest").checkpoint()
    clusters = entity_clusters(listings.select("id", "newest.*")).select("id", "cluster_id")
    entities = listings.join(clusters, "id", "left").withColumn("entity_id", F.coalesce("cluster_id", "id"))
    place = [F.col(f"newest.{c}") for c in ("started_at", "landed_at", "page", "pos")]
    filled = [F.max(F.when(~is_blank(F.col(f"newest.{f}")), F.struct(*place, F.col(f"newest.{f}").alias("value")))).alias(f"any_{f}") for f in FILLED_FIELDS]
    merged = entities.groupBy("entity_id").agg(F.array_sort(F.collect_set("id")).alias("listing_ids"), F.max("newest").alias("newest"), *filled)
    values = {f: F.col(f"newest.{f}") for f in ATTRIBUTE_FIELDS} | {f: F.col(f"any_{f}.value") for f in FILLED_FIELDS}
    values |= {f: parse_number(values[f]) for f in ("longitude", "latitude")}
    return merged.select("entity_id", "listing_ids", *(v.alias(f) for f, v in values.items()))


def trigrams(name: Column) -> Column:
    """The set of 3-character substrings of a name; a shorter name is its own single gram."""
    n = F.length(name)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(name, i, 3))
    return F.array_distinct(F.when(n < 3, F.array(name)).otherwise(grams))


def _by_rarity(names: DataFrame) -> DataFrame:
    """`state, name, grams`: each different name's grams, the rarest of all names first."""
    grams = names.select("state", "name", F.explode(trigrams(F.col("name"))).alias("gram"))
    known = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct("n", "gram")))
    return grams.join(known, "gram").groupBy("state", "name").agg(F.transform(ordered, lambda g: g["gram"]).alias("grams"))


def similar_names(names: DataFrame, percent: int) -> DataFrame:
    """Pairs of different names in one state that share at least `percent` of their grams: `state, name_a, name_b, jaccard`.

    Two such names have a gram in common among the first few of each, if both list their
    grams in one order. With the rarest first, few names meet there. A pair is looked at
    where its first common gram is, and only if the names' lengths allow the similarity,
    so the result has every pair and has it once.
    """
    grams = _by_rarity(names.distinct()).checkpoint()
    size = F.size("grams")
    first = F.slice("grams", 1, (size - F.ceil(size * percent / 100) + 1).cast("int"))
    keyed = grams.select("*", first.alias("first")).select("*", F.explode("first").alias("gram"))
    a, b = (keyed.select("state", "gram", *(F.col(c).alias(f"{c}_{side}") for c in ("name", "grams", "first"))) for side in "ab")
    met = a.join(b, ["state", "gram"]).where(
        (F.col("name_a") < F.col("name_b")) & (100 * F.least(F.size("grams_a"), F.size("grams_b")) >= percent * F.greatest(F.size("grams_a"), F.size("grams_b")))
        & (F.array_intersect("first_a", "first_b")[0] == F.col("gram")))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - F.col("both")
    return met.withColumn("both", both).where(100 * F.col("both") >= percent * union).select("state", "name_a", "name_b", (F.col("both") / union).alias("jaccard"))


def name_near_duplicates(current: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of current breweries in one state whose names share at least `percent` of their trigrams: `id_a, id_b, jaccard`.

    Different names are compared once, whatever the number of breweries that bear them.
    """
    named = with_normal_lookup(current.select("id", "state", "name"), ["state"]).select(
        "id", F.col("n_state").alias("state"), normal_text(F.col("name")).alias("name")).where("state IS NOT NULL AND name IS NOT NULL").checkpoint()
    names = named.select("state", "name")
    alike = similar_names(names, percent)
    turned = alike.select("state", F.col("name_b").alias("name_a"), F.col("name_a").alias("name_b"), "jaccard")
    equal = names.groupBy("state", "name").count().where("count > 1").select("state", F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(1.0).alias("jaccard"))
    a, b = (named.select("state", F.col("id").alias(f"id_{side}"), F.col("name").alias(f"name_{side}")) for side in "ab")
    pairs = alike.unionByName(turned).unionByName(equal).join(a, ["state", "name_a"]).join(b, ["state", "name_b"])
    return pairs.where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b", "jaccard")
