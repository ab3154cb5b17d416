"""Casting, grouping, deduplication and ordering on hand-built rows."""

from pyspark.sql import functions as F

from strata.operators import transforms as X

VERSIONS = [
    ("a", "x", 1, 1), ("a", "x", 2, 2), ("a", "x", None, 3), ("a", "y", 1, 4),
    ("b", "x", 5, 5), ("b", "x", 5, 6), (None, "x", 1, 7), (None, "x", 2, 8), ("c", "x", None, 9),
    ("a", "x", 2, 2),  # an exact copy of a kept row
]


def test_dedup_keeps_newest_per_key_and_is_idempotent(spark):
    df = spark.createDataFrame(VERSIONS, "pk string, ref string, version int, seq int")
    once = X.dedup_latest(df, ["pk", "ref"], ["version", "seq"])
    got = sorted(once.collect(), key=lambda r: r.seq)
    assert [r.seq for r in got] == [2, 4, 6, 8, 9]
    assert once.columns == df.columns
    twice = X.dedup_latest(once, ["pk", "ref"], ["version", "seq"])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_rank_versions_orders_newest_first_nulls_last(spark):
    df = spark.createDataFrame(VERSIONS, "pk string, ref string, version int, seq int")
    r = X.rank_versions(df, ["pk", "ref"], [F.desc_nulls_last("version"), F.desc("seq")])
    top = sorted(x.seq for x in r.where("rn = 1").collect())
    assert top == [2, 4, 6, 8, 9]
    assert r.where("pk = 'a' and ref = 'x'").agg(F.max("rn")).first()[0] == 4


def test_casts_parse_only_numbers(spark):
    vals = ["1.5", " 2.5 ", "1e2", "", "abc", "1,5", None, "n/a", "NULL", "-", "0", "NaN", "inf", "1.5d", "-.5"]
    df = spark.createDataFrame([(v, v) for v in vals], "longitude string, latitude string")
    got = [r.longitude for r in X.cast_columns(df).collect()]
    assert got == [1.5, 2.5, 100.0, None, None, None, None, None, None, None, 0.0, None, None, None, -0.5]


def test_group_count_counts_first_key_values(spark):
    rows = [("micro", "A"), ("micro", "A"), (None, "A"), ("", "A"), ("micro", None), (None, None)]
    df = spark.createDataFrame(rows, "brewery_type string, state string")
    got = {(r.brewery_type, r.state): r.qty_brewery_type_location for r in X.group_count(df).collect()}
    assert got == {("micro", "A"): 2, (None, "A"): 0, ("", "A"): 1, ("micro", None): 1, (None, None): 0}


def test_positions_are_gapless_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 97).alias("k"), F.col("id"))
    out = X.with_position(df, [F.desc("k")]).collect()
    assert [r.position for r in out] == list(range(1, 5001))
    ks = [r.k for r in out]
    assert ks == sorted(ks, reverse=True)


def test_sort_keys_by_code_point_nulls_first(spark):
    rows = [("micro", "b", 1), ("Micro", "a", 1), (" micro", "a", 1), (None, "z", 1), ("micro", None, 1)]
    df = spark.createDataFrame(rows, "brewery_type string, state string, qty_brewery_type_location long")
    got = [(r.brewery_type, r.state) for r in X.sort_keys_asc(df).collect()]
    assert got == [(None, "z"), (" micro", "a"), ("Micro", "a"), ("micro", None), ("micro", "b")]
    top = X.preview_top_n(df, [F.asc_nulls_first("brewery_type"), F.asc_nulls_first("state")], 2).collect()
    assert [(r.position, r.brewery_type) for r in top] == [(1, None), (2, " micro")]
