"""Large tables: how often rows are moved, which columns go along, and how much one task gets."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from strata.functions.text import with_normal_lookup
from strata.jobs import quality as jobs
from strata.operators import history as H
from strata.plans import compaction as C
from strata.plans import incremental as I
from strata.schema import FEED_SCHEMA
from strata.sources import sinks

START = dt.datetime(2026, 3, 1)


def feed_of(spark, breweries=20, runs=3):
    """Made-up listings: every brewery once per run."""
    row = {"run_id": F.col("id") % runs + 1, "n": F.floor(F.col("id") / runs)}
    made = spark.range(breweries * runs).withColumns(row)
    own = {"id": F.format_string("b%05d", "n"), "run_id": F.col("run_id"), "page": F.floor(F.col("n") / 50), "pos": F.col("n") % 50,
           "landed_at": F.lit(START) + F.make_dt_interval(days=F.col("run_id").cast("int")), "state": F.concat(F.lit("State "), F.col("n") % 3), "brewery_type": F.concat(F.lit("type "), F.col("n") % 2)}
    return made.select(*(own.get(f.name, F.concat(F.lit(f.name), F.col("n"))).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA))


def log_of(spark, runs=3):
    rows = [(r, (START + dt.timedelta(days=r)).date(), START + dt.timedelta(days=r), "{}") for r in range(1, runs + 1)]
    return spark.createDataFrame(rows, "run_id long, logical_date date, started_at timestamp, conf string")


@pytest.fixture
def large(spark):
    """Plans as for tables that are too large to be sent around unasked."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_leaves_the_feed_in_place_until_it_is_grouped(large):
    assert "BroadcastHashJoin" in plan(H.current_snapshot(feed_of(large), log_of(large)))


@pytest.mark.parametrize("job, unused", [(jobs.contact_normalization, "address_1"), (jobs.coordinate_quality, "website_url")])
def test_reports_read_only_the_columns_they_need(spark, tmp_path, job, unused):
    feed_of(spark).write.parquet(f"{tmp_path}/brewery_feed.parquet")
    log_of(spark).write.parquet(f"{tmp_path}/extract_runs.parquet")
    box = "'Calvessa' state, 'CV' state_code, 0D min_latitude, 1D max_latitude, 0D min_longitude, 1D max_longitude"
    spark.sql(f"SELECT {box}").write.parquet(f"{tmp_path}/geo_areas.parquet")
    assert unused not in plan(job(spark, str(tmp_path)))


@pytest.mark.parametrize("job", [H.history_versions, H.lifecycle, H.field_change_frequency])
def test_appearances_are_dealt_out_by_brewery_once(large, job):
    assert len(re.findall(r"Exchange hashpartitioning\(id#", plan(job(feed_of(large), log_of(large))))) == 1


def test_churn_moves_no_attributes_but_the_state(large):
    assert "address_1" not in plan(H.churn_by_state(feed_of(large), log_of(large)))


def test_rows_stay_in_place_when_types_and_states_are_looked_up(large):
    assert "SortMergeJoin" not in plan(with_normal_lookup(feed_of(large), ["brewery_type", "state"]))


def test_runs_are_stored_after_a_single_shuffle(spark, tmp_path):
    context = spark.sparkContext
    context.setJobGroup("prepare", "store the rows of two runs")
    _, name = I.prepare_runs(feed_of(spark, 3000, 2), f"{tmp_path}/rows", 2, with_groups=False)
    context.setLocalProperty("spark.jobGroup.id", None)
    I.forget(spark, name)
    assert len(context.statusTracker().getJobIdsForGroup("prepare")) == 2  # the shuffle, and the write
    assert [len(list(tmp_path.glob(f"rows/run_id={r}/*.parquet"))) for r in (1, 2)] == [2, 2]


def test_landing_is_compressed_and_cut_into_bounded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 10)
    rows = feed_of(spark, 25, 1).coalesce(1)
    sinks.write_json_lines(rows, f"{tmp_path}/landing")
    assert len(list(tmp_path.glob("landing/*.json.gz"))) == 3
    assert spark.read.json(f"{tmp_path}/landing").count() == 25


def test_compaction_gives_every_new_file_its_own_task(spark, tmp_path):
    path = f"{tmp_path}/bronze"
    feed_of(spark, 4000, 4).repartition(40).write.partitionBy("run_id").parquet(path)
    size = sum(f.stat().st_size for f in tmp_path.glob("bronze/run_id=1/*.parquet"))
    C.compact(spark, path, FEED_SCHEMA, "run_id", size // 6)
    assert max(f.stat().st_size for f in tmp_path.glob("bronze/run_id=*/*.parquet")) < 1.5 * (size // 6)
    assert spark.read.parquet(path).count() == 16000
