"""Approximate aggregates with stated error, computed from mergeable sketches.

Each sketch is built per task and merged in the shuffle, so memory per group is
bounded whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import valid_point
from strata.functions.text import with_normal_lookup


def approx_distinct_by_state(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct breweries per normalised state (1% standard error)."""
    n = with_normal_lookup(feed.select("id", "state"), ["state"])
    return n.groupBy(F.col("n_state").alias("state")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_breweries"))


def approx_coordinate_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentiles of latitude and longitude per state (rank error 1/accuracy)."""
    p = with_normal_lookup(current.where(valid_point(F.col("latitude"), F.col("longitude"))), ["state"])
    p = p.where(F.col("n_state").isNotNull())
    qs = [0.1, 0.5, 0.9]
    g = p.groupBy(F.col("n_state").alias("state")).agg(
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx("latitude", qs, accuracy).alias("lat"),
        F.percentile_approx("longitude", qs, accuracy).alias("lon"))
    return g.select("state", "points",
                    *[F.col("lat")[i].alias(f"lat_p{int(q * 100)}") for i, q in enumerate(qs)],
                    *[F.col("lon")[i].alias(f"lon_p{int(q * 100)}") for i, q in enumerate(qs)])


def approx_top_cities(feed: DataFrame, k: int = 10, tracked: int = 100_000) -> DataFrame:
    """The k cities with the most landed rows, from a frequent-items sketch.

    Cities are dealt out by a hash, each part keeps a sketch of `tracked` items, and
    64 sketches are combined in the end. Counts are exact while the distinct cities
    stay under `tracked`, and the error grows with rows per tracked item.
    """
    n = with_normal_lookup(feed.select("city"), ["city"]).where(F.col("n_city").isNotNull())
    parts = n.groupBy(F.pmod(F.xxhash64("n_city"), F.lit(64))).agg(F.expr(f"approx_top_k_accumulate(n_city, {int(tracked)})").alias("part"))
    top = parts.agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(part, {int(tracked)}), {int(k)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("city"), F.col("t.count").cast("double").alias("approx_rows"))
