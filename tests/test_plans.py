"""Physical plans: pruned scans, pushed filters, no Python in the layer jobs, partition pruning."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from strata.jobs import history as hist
from strata.operators import transforms as X
from strata.plans import layers as L
from strata.schema import SILVER_SCHEMA, SOURCE_SCHEMA
from strata.session import new_work_path
from strata.sources.files import read_parquet


def plan_of(df) -> str:
    """The formatted physical plan, as `explain` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_gold_reads_two_columns_and_runs_no_python(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/brewery_feed.parquet")
    silver = new_work_path(spark, "silver")
    feed.select(*SOURCE_SCHEMA.fieldNames()).withColumns({"longitude": F.lit(None).cast("double"),
                                                          "latitude": F.lit(None).cast("double")}) \
        .write.partitionBy("state").parquet(silver)
    gold = X.group_count(read_parquet(spark, silver, SILVER_SCHEMA))
    plan = plan_of(gold)
    assert "ReadSchema: struct<brewery_type:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_lookup_prunes_to_one_state_partition(spark, sf0001):
    df = hist.breweries_in_state(spark, sf0001)
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(state_key" in plan


def test_filters_reach_the_scan(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/brewery_feed.parquet").where(F.col("run_id") == 5207).select("id")
    plan = plan_of(feed)
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,5207)]" in plan
    assert "ReadSchema: struct<id:string,run_id:bigint>" in plan


def test_silver_job_can_deduplicate(spark):
    rows = [("a", "x", "1.0", "2.0"), ("a", "y", "1.0", "2.0"), ("b", "z", None, None)]
    df = spark.createDataFrame([(r[0], r[1], None, None, None, None, None, None, None, None, r[2], r[3], None, None,
                                 "S", None) for r in rows], SOURCE_SCHEMA)
    bronze, silver = new_work_path(spark, "b"), new_work_path(spark, "s")
    df.write.partitionBy("brewery_type").parquet(bronze)
    L.silver_job(spark, bronze, silver, dedup_keys=["id"], dedup_order=["name"])
    got = sorted((r.id, r.name) for r in read_parquet(spark, silver, SILVER_SCHEMA).collect())
    assert got == [("a", "y"), ("b", "z")]


def test_top_k_per_state_limits_before_the_window(spark, sf0001):
    plan = plan_of(hist.top_cities_per_state(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_newest_row_per_key_aggregates_before_the_shuffle(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/brewery_feed.parquet")
    plan = plan_of(X.dedup_latest(feed))
    assert "Window" not in plan
    # A partial aggregate before the exchange and a final one after it.
    assert len(re.findall(r"\(\d+\) \w*Aggregate", plan)) >= 2
