"""Published versions and their log, and compaction that may stop at any move."""

import pytest
from pyspark.sql import functions as F

from strata.plans import compaction, publish
from strata.schema import FEED_SCHEMA
from strata.session import new_work_path
from tests.conftest import bag
from tests.test_history import _feed, _runs


def test_a_run_is_judged_against_the_last_published_one():
    sizes = [(1, 100), (2, 90), (3, 80), (4, 81), (5, 72), (6, 200), (7, 100)]  # each at, above or below nine tenths
    assert publish.judge(sizes, None, 0.9) == [
        (1, 100, None, None, True), (2, 90, 1, 100, True), (3, 80, 2, 90, False), (4, 81, 2, 90, True), (5, 72, 4, 81, False),
        (6, 200, 4, 81, True), (7, 100, 6, 200, False)]
    assert all(d[-1] for d in publish.judge(sizes, None, None))


def _gold(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rejected_and_stopped_publications_leave_the_table_alone(spark, monkeypatch):
    root, runs = new_work_path(spark, "published"), _runs(spark, *[None] * 5)
    first = _feed(spark, [(1, i, "x") for i in "abcdefghij"])
    publish.publish_runs(spark, first, runs, root, 0.9)
    assert _gold(publish.published_gold(spark, root)) == [(None, "x", 0)]
    cut_off = first.unionByName(_feed(spark, [(2, i, "y") for i in "abcdefgh"]))
    publish.publish_runs(spark, cut_off, runs, root, 0.9)
    assert _gold(publish.published_gold(spark, root)) == [(None, "x", 0)]
    more = cut_off.unionByName(_feed(spark, [(3, i, "z") for i in "abcdefghi"]).withColumn("brewery_type", F.lit("micro")))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(publish, "_append", stop)
        publish.publish_runs(spark, more, runs, root, 0.9)
    assert _gold(publish.published_gold(spark, root)) == [(None, "x", 0)] and publish.all_versions(spark, root).count() == 1
    for _ in range(2):  # the second time there is nothing to do
        publish.publish_runs(spark, more, runs, root, 0.9)
        assert _gold(publish.published_gold(spark, root)) == [("micro", "z", 9)]
        assert _gold(publish.all_versions(spark, root)) == [(1, 1, None, "x", 0), (2, 3, "micro", "z", 9)]
    assert _gold(publish.decisions(spark, root)) == [(1, 10, None, None, True), (2, 8, 1, 10, False), (3, 9, 1, 10, True)]
    publish.restore(spark, root, 1)
    assert _gold(publish.published_gold(spark, root)) == [(None, "x", 0)] == _gold(publish.published_gold(spark, root, 1))
    assert _gold(publish.published_gold(spark, root, 2)) == [("micro", "z", 9)]
    with pytest.raises(ValueError, match="no version 3"):
        publish.published_gold(spark, root, 3)


def test_compaction_keeps_every_row_and_finishes_what_stopped(spark, odd, monkeypatch):
    feed = spark.read.parquet(f"{odd}/brewery_feed.parquet").select(*FEED_SCHEMA.fieldNames())
    path = new_work_path(spark, "small-files")
    feed.where("run_id % 5 > 0").repartition(6).write.partitionBy("run_id").parquet(path)
    feed.where("run_id % 5 = 0").repartition("run_id").write.mode("append").partitionBy("run_id").parquet(path)
    expected = bag(feed.toPandas(), feed.columns)

    def rows():
        return bag(spark.read.schema(FEED_SCHEMA).parquet(path).select(*feed.columns).toPandas(), feed.columns)

    def files():
        return {r.run_id: r.files for r in compaction.partition_files(spark, path, "run_id").collect()}

    before, move, moves = files(), compaction.Folders.move, []

    def stopping(self, a, b):
        if len(moves) == 3:
            raise InterruptedError
        moves.append((a, b))
        move(self, a, b)

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(compaction.Folders, "move", stopping)
        compaction.compact(spark, path, FEED_SCHEMA, "run_id")
    assert len(files()) == len(before) - 1  # one partition is aside, and its rows with it
    assert len(compaction.finish_stopped(spark, path)) == 1 and rows() == expected
    untouched = {r[0] for r in spark.read.format("binaryFile").load(path).where("run_id % 5 = 0").select("path").collect()}
    assert compaction.compact(spark, path, FEED_SCHEMA, "run_id") == sum(n > 1 for n in before.values()) - 2
    assert rows() == expected and set(files().values()) == {1}
    assert untouched == {r[0] for r in spark.read.format("binaryFile").load(path).where("run_id % 5 = 0").select("path").collect()}
    assert compaction.compact(spark, path, FEED_SCHEMA, "run_id") == 0
    assert compaction.compact(spark, path, FEED_SCHEMA, "run_id", target_bytes=1000) == 0  # large files are never split
