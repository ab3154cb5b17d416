"""Runs compared with one another, and the current directory."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.jobs import quality
from strata.operators import history as H
from strata.schema import FEED_SCHEMA, SOURCE_FIELDS
from tests.test_plans import plan_of

T0 = dt.datetime(2026, 3, 1)


def _feed(spark, rows):
    """Made-up feed rows for the test from (run, id, state)."""
    blank = dict.fromkeys(FEED_SCHEMA.fieldNames())
    return spark.createDataFrame([tuple((blank | {"run_id": r, "id": i, "state": s, "page": 1, "pos": k, "landed_at": T0}).values())
                                  for k, (r, i, s) in enumerate(rows)], FEED_SCHEMA)


def _runs(spark, *confs):
    return spark.createDataFrame([(k, T0.date(), T0 + dt.timedelta(days=k), c) for k, c in enumerate(confs, 1)],
                                 "run_id long, logical_date date, started_at timestamp, conf string")


def test_churn_has_one_row_for_a_null_state(spark):
    feed = _feed(spark, [(1, "a", None), (1, "b", "x"), (2, "b", "x"), (2, "c", None)])
    got = {(r.run_id, r.state): (r.listed, r.added, r.removed) for r in H.churn_by_state(feed, _runs(spark, None, None)).collect()}
    assert got == {(1, None): (1, None, None), (1, "x"): (1, None, None), (2, None): (1, 1, 1), (2, "x"): (1, 0, 0)}


def test_nothing_to_compare_or_active_without_complete_runs(spark):
    feed, runs = _feed(spark, [(1, "a", "x"), (2, "a", "x")]), _runs(spark, None, '{"max_pages": 3}')
    assert H.snapshot_diff(feed, runs).count() == 0
    capped = _runs(spark, '{"max_pages": 3}', '{"max_pages": 3}')
    assert [r.is_active for r in H.current_snapshot(feed, capped).collect()] == [False]
    assert H.current_directory(feed, capped).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_current_directory_reads_recent_runs_only(spark, request, tables):
    folder = request.getfixturevalue(tables)
    feed, runs = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("brewery_feed", "extract_runs"))
    current = H.current_directory(feed, runs)
    whole = H.active(H.current_snapshot(feed, runs))
    assert current.exceptAll(whole).count() == whole.exceptAll(current).count() == 0 and current.count() > 0
    assert "GreaterThanOrEqual(run_id," in plan_of(current)


def test_clean_and_quarantined_rows_are_the_feed(spark, odd, tmp_path):
    bad = quality.quarantine_records(spark, odd, f"file://{tmp_path}/q")
    clean = spark.read.schema(FEED_SCHEMA).parquet(f"file://{tmp_path}/q/checked/is_clean=true").select(*FEED_SCHEMA.fieldNames())
    feed = spark.read.parquet(f"{odd}/brewery_feed.parquet").select(*FEED_SCHEMA.fieldNames())
    both = clean.unionByName(bad.drop("reasons"))
    key = F.xxhash64(*SOURCE_FIELDS, "run_id", "page", "pos", "landed_at")
    assert both.count() == feed.count()
    assert both.agg(F.sum(key.cast("decimal(38,0)"))).first() == feed.agg(F.sum(key.cast("decimal(38,0)"))).first()
    assert bad.where(F.size("reasons") == 0).count() == 0
