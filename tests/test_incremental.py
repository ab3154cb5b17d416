"""Run-by-run merges into silver and the gold table kept alongside."""

import pytest
from pyspark.sql import functions as F

from strata.plans import incremental as I
from strata.schema import SOURCE_FIELDS
from strata.session import new_work_path
from tests.test_history import _feed, _runs

DAY = 86_400_000_000


def _counts(state):
    return sorted(map(tuple, state.where("is_active").groupBy("group_type", "group_state").count().collect()), key=str)


FEED = [(1, "a", "x"), (1, "b", "x"), (1, "c", None), (1, "d", "y"),
        (2, "a", "z"), (2, "b", "x"), (2, "c", None), (2, "d", "y"),
        (3, "e", "x"), (4, "b", "x"), (4, "d", "y")]


def _changes(spark, root, step):
    return {r.state: r.change for r in spark.read.schema(I.CHANGE_SCHEMA).parquet(f"{root}/gold/changes/step={step}").collect()}


@pytest.mark.parametrize("kept", [16, 2])
def test_gold_equals_a_recompute_after_every_run_and_logs_changed_groups_only(spark, monkeypatch, kept):
    monkeypatch.setattr(I, "CHANGES_KEPT", kept)
    root, seen = new_work_path(spark, "gold"), []

    def check(state, gold, run_id):
        assert sorted(map(tuple, gold.collect()), key=str) == _counts(state)
        seen.append(run_id)

    runs = _runs(spark, None, None, '{"max_pages": 1}', None)
    gold = I.incremental_gold(spark, _feed(spark, FEED), runs, root, check)
    assert seen == [1, 2, 3, 4] and {r.state: r.breweries for r in gold.collect()} == {"x": 1, "y": 1}
    assert [_changes(spark, root, k) for k in (1, 2, 3, 4)] == [{"x": 2, None: 1, "y": 1}, {"x": -1, "z": 1}, {"x": 1}, {"x": -1, "z": -1, None: -1}]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("strata_")]


def test_merges_go_on_from_the_stored_table(spark, monkeypatch):
    root, runs, merged = new_work_path(spark, "merges"), _runs(spark, None, None, '{"max_pages": 1}', None), []
    feed = _feed(spark, FEED)

    def facts():
        state = I.read_silver(spark, root)
        return sorted((r.id, r.state, r.first_run_id, r.last_run_id, r.is_active) for r in state.collect()), sorted(map(tuple, I.read_gold_current(spark, root).collect()), key=str)

    def upsert(rows, **more):
        merged.clear()
        I.upsert_runs(spark, rows, runs, root, lambda _, run_id: merged.append(run_id), with_groups=True, **more)
        return list(merged)

    assert upsert(feed.where("run_id <= 2")) == [1, 2]
    before = facts()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):  # stopped after silver was written
        m.setattr(I, "log_changes", stop)
        upsert(feed)
    assert facts() == before
    assert upsert(feed) == [3, 4] and upsert(feed) == []
    after = facts()
    assert upsert(feed, again=[2, 4]) == [2, 4] and facts() == after  # merging a run once more changes nothing
    root = new_work_path(spark, "merges")
    assert upsert(feed) == [1, 2, 3, 4] and facts() == after


def test_merging_twice_or_late_changes_nothing_newer(spark):
    def rows(state, *ids):
        feed = _feed(spark, [(state, i, f"s{state}") for i in ids])
        return I.run_rows(feed).select(*[F.lit(None).cast("double").alias(f) if f in ("longitude", "latitude") else f for f in SOURCE_FIELDS],
                                       F.lit("t").alias("group_type"), F.col("state").alias("group_state"), "run_id")

    def stored(df):
        path = new_work_path(spark, "state")
        df.write.parquet(path)
        return spark.read.schema(I.SILVER_STATE_SCHEMA).parquet(path)

    def facts(df):
        return sorted((r.id, r.state, r.first_run_id, r.last_run_id, r.is_active) for r in df.collect())

    first = stored(I.merge_run(I.empty_silver_state(spark), rows(2, "a", "b"), 2 * DAY, None))
    assert facts(first) == [("a", "s2", 2, 2, True), ("b", "s2", 2, 2, True)]  # active although no run was complete
    newer = stored(I.merge_run(first, rows(3, "b"), 3 * DAY, 3 * DAY))
    assert facts(newer) == [("a", "s2", 2, 2, False), ("b", "s3", 2, 3, True)]
    again = stored(I.merge_run(newer, rows(3, "b"), 3 * DAY, 3 * DAY))
    assert facts(again) == facts(newer) and I.group_changes(again).count() == 0
    late = I.merge_run(again, rows(1, "a", "b", "c"), DAY, 3 * DAY)
    assert facts(late) == [("a", "s2", 1, 2, False), ("b", "s3", 1, 3, True), ("c", "s1", 1, 1, False)]


def test_a_merge_uses_every_core(spark):
    cores = spark.sparkContext.defaultParallelism
    assert I.state_buckets(spark.range(2 * 10_000 * cores), 2) == cores
    assert I.state_buckets(spark.range(2 * 9_999), 2) == 1
    assert I.state_buckets(spark.range(2 * 100_000 * (cores + 1)), 2) == cores + 1
