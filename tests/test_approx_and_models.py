"""Queries without exact SQL: approximate summaries within their stated error,
ordering laws, and clustering invariants."""

import math

from pyspark.sql import functions as F

from strata.functions.geo import valid_point
from strata.functions.text import normal_text
from strata.jobs import models as mdl
from strata.jobs.common import current, feed


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.s: r.n for r in feed(spark, sf001).groupBy(normal_text(F.col("state")).alias("s"))
             .agg(F.countDistinct("id").alias("n")).collect()}
    approx = {r.state: r.approx_breweries for r in mdl.approx_distinct_by_state(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for s, n in exact.items():
        assert abs(approx[s] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf001):
    cur = current(spark, sf001).where(valid_point(F.col("latitude"), F.col("longitude")))
    cur = cur.withColumn("s", normal_text(F.col("state"))).where(F.col("s").isNotNull())
    values = {}
    for r in cur.select("s", "latitude", "longitude").collect():
        values.setdefault(r.s, ([], []))
        values[r.s][0].append(r.latitude)
        values[r.s][1].append(r.longitude)
    for r in mdl.approx_coordinate_quantiles(spark, sf001).collect():
        lats, lons = values[r.state]
        n = len(lats)
        assert r.points == n
        for q, lat, lon in ((0.1, r.lat_p10, r.lon_p10), (0.5, r.lat_p50, r.lon_p50), (0.9, r.lat_p90, r.lon_p90)):
            for vals, got in ((lats, lat), (lons, lon)):
                at_most = sum(1 for v in vals if v <= got)
                assert abs(at_most - q * n) <= 0.01 * n + 1 + sum(1 for v in vals if v == got)


def test_approx_top_cities_bounds(spark, sf001):
    exact = {r.c: r.n for r in feed(spark, sf001).select(normal_text(F.col("city")).alias("c"))
             .where("c is not null").groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    got = {r.city: r.approx_rows for r in mdl.approx_top_cities(spark, sf001).collect()}
    assert len(got) <= 10
    for c, n in exact.items():
        if n > 1.02 * tenth:
            assert c in got
        if n < 0.98 * tenth:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.01 * exact[c]


def test_kmeans_assigns_each_point_to_its_nearest_centre(spark, sf001):
    out = mdl.geo_kmeans_clusters(spark, sf001, k=6).collect()
    located = current(spark, sf001).where(valid_point(F.col("latitude"), F.col("longitude"))).count()
    assert len(out) == located and len({r.id for r in out}) == located
    centres = {r.cluster: (r.center_latitude, r.center_longitude) for r in out}
    assert len(centres) <= 6

    def unit(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return (math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a))

    cu = {c: unit(*p) for c, p in centres.items()}
    pts = {r.id: (r.latitude, r.longitude) for r in current(spark, sf001).select("id", "latitude", "longitude")
           .where(valid_point(F.col("latitude"), F.col("longitude"))).collect()}
    # k-means assigns by distance to the (unnormalised) 3-D centre, so a point on a
    # boundary may sit marginally closer in direction to another centre.
    nearest = 0
    for r in out:
        p = unit(*pts[r.id])
        dots = {c: sum(x * y for x, y in zip(p, u)) for c, u in cu.items()}
        nearest += dots[r.cluster] >= max(dots.values()) - 1e-9
    assert nearest >= 0.99 * len(out)
