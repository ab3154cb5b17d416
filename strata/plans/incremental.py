"""Incremental maintenance: per-run bronze partitions, silver upserts, gold refreshes.

Runs are merged into a stored silver table one at a time, and gold is kept as a log of
what each merge changed. A log of merges says where the tables stand. Its entry is
written last, so a merge that stopped midway is as if it had never begun: the next job
goes on from the last entry and writes the unfinished parts again.

The silver table is replaced by writing the new state to a second folder and reading
from it next time (Spark cannot overwrite a table it is reading), so each step reads a
written table and its lineage stays short.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import parse_number, with_normal_lookup
from strata.operators.history import is_complete, run_rows
from strata.schema import ATTRIBUTE_FIELDS, SOURCE_FIELDS, SOURCE_SCHEMA
from strata.sources.files import read_parquet
from strata.sources.sinks import replace_partitions

BRONZE_RUN_SCHEMA = T.StructType(SOURCE_SCHEMA.fields + [T.StructField("run_id", T.LongType())])


# ---------------------------------------------------------------- bronze by run

def load_runs_into_bronze(landed: DataFrame, bronze_path: str) -> str:
    """Write the runs present in `landed` into bronze, one partition per run.

    Only the partitions of the runs being loaded are replaced, so reloading a
    run leaves the table unchanged and other runs untouched.
    """
    return replace_partitions(landed.select(*SOURCE_FIELDS, "run_id"), bronze_path, "run_id")


def read_bronze_runs(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze-by-run table: sixteen text fields and run_id."""
    return read_parquet(spark, bronze_path, BRONZE_RUN_SCHEMA)


# ---------------------------------------------------------------- silver upsert

SILVER_STATE_SCHEMA = T.StructType(
    [T.StructField(f, T.DoubleType() if f in ("longitude", "latitude") else T.StringType()) for f in SOURCE_FIELDS]
    + [T.StructField("first_run_id", T.LongType()), T.StructField("first_started_at", T.TimestampType()),
       T.StructField("last_run_id", T.LongType()), T.StructField("last_started_at", T.TimestampType()),
       T.StructField("is_active", T.BooleanType()),
       T.StructField("group_type", T.StringType()), T.StructField("group_state", T.StringType()),
       # the gold group and activity before the latest merge
       T.StructField("was_type", T.StringType()), T.StructField("was_state", T.StringType()),
       T.StructField("was_active", T.BooleanType())]
)

RUN_ROWS_SCHEMA = T.StructType(
    [T.StructField(f, T.DoubleType() if f in ("longitude", "latitude") else T.StringType()) for f in SOURCE_FIELDS]
    + [T.StructField("group_type", T.StringType()), T.StructField("group_state", T.StringType()),
       T.StructField("run_id", T.LongType())]
)


def empty_silver_state(spark: SparkSession) -> DataFrame:
    """A silver state with no breweries, the start of a sequence of merges."""
    return spark.createDataFrame([], SILVER_STATE_SCHEMA)


def save_bucketed(df: DataFrame, path: str, buckets: int, partition_by: str | None = None) -> tuple[DataFrame, str]:
    """Store `df` at `path` as a table bucketed and sorted by brewery id; return it read back, and its name.

    Two tables bucketed alike join bucket to bucket: merging a run into the
    stored state shuffles neither side. The table is registered in the session
    catalog under a fresh name, for `forget` to drop; its files live at `path`.
    """
    name = f"strata_{uuid.uuid4().hex[:16]}"
    w = df.write.mode("overwrite").format("parquet").bucketBy(buckets, "id").sortBy("id").option("path", path)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.saveAsTable(name)
    return df.sparkSession.table(name), name


def open_bucketed(spark: SparkSession, path: str, schema: T.StructType, buckets: int) -> tuple[DataFrame, str]:
    """Register a table that an earlier `save_bucketed` left at `path`, so that its buckets are known again."""
    name = f"strata_{uuid.uuid4().hex[:16]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (id) SORTED BY (id) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name), name


def forget(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry of a `save_bucketed` table; its files stay."""
    spark.sql(f"DROP TABLE {name}")


def prepare_runs(feed: DataFrame, path: str, buckets: int, with_groups: bool = True) -> tuple[DataFrame, str]:
    """Each brewery's row per run (latest landed), typed and (optionally) with its
    normalised gold group, stored partitioned by run (a merge reads only its own
    run) and bucketed by id.

    The feed is dealt out once, by run and bucket: a task drops the repeats of the buckets
    it holds and writes one file for each."""
    dealt = feed.withColumn("bucket", F.pmod(F.hash("id"), F.lit(buckets))).repartition("run_id", "bucket")
    rows = run_rows(dealt, "bucket").select(*SOURCE_FIELDS, "run_id")
    if with_groups:
        rows = with_normal_lookup(rows, ["brewery_type", "state"], prefix="g_", spellings=feed)
    else:
        rows = rows.withColumns({"g_brewery_type": F.lit(None).cast("string"),
                                 "g_state": F.lit(None).cast("string")})
    rows = rows.withColumns({
        "longitude": parse_number(F.col("longitude")), "latitude": parse_number(F.col("latitude")),
        "group_type": F.col("g_brewery_type"), "group_state": F.col("g_state")})
    return save_bucketed(rows.select(*RUN_ROWS_SCHEMA.fieldNames()), path, buckets, "run_id")


def merge_run(stored: DataFrame, rows: DataFrame, started_at_micros: int,
              latest_complete_micros: int | None) -> DataFrame:
    """Merge one run's rows (one per id, as `prepare_runs` stores them) into the silver state.

    `was_type`, `was_state` and `was_active` keep each id's gold group and activity
    from before the merge, so the groups it changed can be told from the result.

    The run's row replaces the stored one unless the stored version comes from
    a run started later. `first_run_id` keeps the earliest-started run holding
    the id. `is_active` marks ids listed in the latest complete run merged so
    far or in any run started after it; absent ids are kept, marked inactive,
    never deleted. Merging a run twice changes nothing.
    """
    started = F.timestamp_micros(F.lit(int(started_at_micros)))
    carried = ATTRIBUTE_FIELDS + ["group_type", "group_state"]
    new = rows.select("id", *[F.col(f).alias(f"n_{f}") for f in carried], F.col("run_id").alias("n_run"))
    j = stored.join(new, "id", "full")
    has_new = F.col("n_run").isNotNull()
    has_old = F.col("last_run_id").isNotNull()
    take_new = has_new & (~has_old | (F.col("last_started_at") <= started))
    first_new = has_new & (~has_old | (F.col("first_started_at") > started))
    cols = {f: F.when(take_new, F.col(f"n_{f}")).otherwise(F.col(f)) for f in carried}
    cols.update({
        "last_run_id": F.when(take_new, F.col("n_run")).otherwise(F.col("last_run_id")),
        "last_started_at": F.when(take_new, started).otherwise(F.col("last_started_at")),
        "first_run_id": F.when(first_new, F.col("n_run")).otherwise(F.col("first_run_id")),
        "first_started_at": F.when(first_new, started).otherwise(F.col("first_started_at")),
    })
    before = {"was_type": F.col("group_type"), "was_state": F.col("group_state"),
              "was_active": F.coalesce("is_active", F.lit(False))}
    merged = j.withColumns(before).withColumns(cols)
    if latest_complete_micros is None:
        active = F.lit(True)  # no complete listing has shown anything to be gone
    else:
        active = F.col("last_started_at") >= F.timestamp_micros(F.lit(int(latest_complete_micros)))
    return merged.withColumn("is_active", active).select(*SILVER_STATE_SCHEMA.fieldNames())


def run_order(feed: DataFrame, runs: DataFrame) -> list[tuple[int, int, bool]]:
    """(run_id, started_at in microseconds, complete) of the runs holding feed rows, by start.

    One row per run, so the list is as small as the run log.
    """
    present = feed.select("run_id").distinct()
    r = runs.join(present, "run_id").select(
        "run_id", F.unix_micros("started_at").alias("t"), is_complete(F.col("conf")).alias("c"))
    return [(int(x.run_id), int(x.t), bool(x.c)) for x in r.orderBy("t", "run_id").collect()]


ROWS_PER_BUCKET = 100_000
#: Fewer rows than this are not worth a task of their own.
LEAST_ROWS_PER_BUCKET = 10_000


def state_buckets(feed: DataFrame, n_runs: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for the silver state: about `rows_per_bucket` breweries each, or fewer while cores would be idle.

    A merge has a task per bucket, so a smaller directory is cut into as many buckets
    as there are cores, of at least `LEAST_ROWS_PER_BUCKET` breweries.
    The directory holds roughly one run's worth of rows; the feed's row count
    comes from Parquet footers, so this costs no scan of the data.
    """
    per_run = feed.count() / max(1, n_runs)
    cores = feed.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(per_run / rows_per_bucket), min(cores, int(per_run // LEAST_ROWS_PER_BUCKET)))


#: One entry per merge. `gold_step` is the last step up to which gold's changes had been added up.
MERGE_SCHEMA = T.StructType([
    T.StructField("step", T.LongType()), T.StructField("run_id", T.LongType()), T.StructField("started_micros", T.LongType()),
    T.StructField("complete", T.BooleanType()), T.StructField("buckets", T.LongType()), T.StructField("gold_step", T.LongType())])


def merges(spark: SparkSession, root: str) -> list[Row]:
    """The merges finished so far, in order; as small as the run log."""
    try:
        return read_parquet(spark, f"{root}/merges", MERGE_SCHEMA).orderBy("step").collect()
    except AnalysisException:
        return []  # nothing was merged yet


def _silver_path(root: str, step: int) -> str:
    return f"{root}/silver_{'ab'[step % 2]}"


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver table after the last finished merge."""
    done = merges(spark, root)
    return read_parquet(spark, _silver_path(root, done[-1].step), SILVER_STATE_SCHEMA) if done else empty_silver_state(spark)


def upsert_runs(spark: SparkSession, feed: DataFrame, runs: DataFrame, root: str,
                on_merged=None, buckets: int | None = None, with_groups: bool = False, again: Sequence[int] = ()) -> DataFrame:
    """Merge every run that the stored silver table lacks, one at a time, in order of start.

    Goes on from where the last call with the same `root` ended, so one new run costs one
    merge. Runs in `again` are merged once more, for instance after late pages have
    landed; without new rows that changes nothing.

    The stored state and the prepared run rows are bucketed alike by id, so each merge is
    a bucket-to-bucket join without a shuffle of the directory. With `with_groups` the
    state also carries each brewery's normalised gold group, and gold's changes are kept
    (see `read_gold_current`). `on_merged(state, run_id)` is called after each merge.
    Returns the final state, read from its files.
    """
    done = merges(spark, root)
    merged = [m.run_id for m in done if m.run_id not in again]
    due = feed.where(~F.col("run_id").isin(merged)) if merged else feed
    order = run_order(due, runs)
    if not order:
        return read_silver(spark, root)
    step, gold_step = (done[-1].step, done[-1].gold_step) if done else (0, 0)
    buckets = done[-1].buckets if done else buckets or state_buckets(due, len(order))
    latest_complete = max((m.started_micros for m in done if m.complete), default=None)
    prepared, rows_name = prepare_runs(due, f"{root}/run_rows", buckets, with_groups)
    if done:
        current, name = open_bucketed(spark, _silver_path(root, step), SILVER_STATE_SCHEMA, buckets)
    else:
        current, name = save_bucketed(empty_silver_state(spark), _silver_path(root, step), buckets)
    for step, (run_id, t, complete) in enumerate(order, step + 1):
        if complete:
            latest_complete = t if latest_complete is None else max(latest_complete, t)
        after = merge_run(current, prepared.where(F.col("run_id") == run_id), t, latest_complete)
        stored, new_name = save_bucketed(after, _silver_path(root, step), buckets)
        forget(spark, name)
        current, name = stored, new_name
        if with_groups:
            log_changes(current, root, step)
            if step - gold_step >= CHANGES_KEPT:
                add_up_changes(spark, root, gold_step, step)
                gold_step = step
        entry = [(step, run_id, t, complete, buckets, gold_step)]
        spark.createDataFrame(entry, MERGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/merges")
        if on_merged is not None:
            on_merged(current, run_id)
    forget(spark, name)
    forget(spark, rows_name)
    return read_silver(spark, root)


# ---------------------------------------------------------------- gold refresh

CHANGE_SCHEMA = T.StructType([
    T.StructField("brewery_type", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("change", T.LongType()), T.StructField("step", T.LongType())])
#: Merges whose changes are kept apart before they are added up.
CHANGES_KEPT = 16


def group_changes(state: DataFrame) -> DataFrame:
    """How much the latest merge changed each gold group's count: `brewery_type, state, change`, without zeros."""
    left = F.struct(F.col("was_type").alias("brewery_type"), F.col("was_state").alias("state"), (-F.col("was_active").cast("int")).alias("step"))
    came = F.struct(F.col("group_type").alias("brewery_type"), F.col("group_state").alias("state"), F.col("is_active").cast("int").alias("step"))
    return (state.where("was_active OR is_active").select(F.inline(F.array(left, came)))
            .groupBy("brewery_type", "state").agg(F.sum("step").alias("change")).where("change <> 0"))


def log_changes(state: DataFrame, root: str, step: int) -> None:
    """Store what the latest merge changed in gold: changed groups only. A repeated step replaces its own changes."""
    group_changes(state).coalesce(1).write.mode("overwrite").parquet(f"{root}/gold/changes/step={step}")


def _counts(spark: SparkSession, root: str, gold_step: int, step: int) -> DataFrame:
    """Each group's count after a step: the sums up to `gold_step`, and the changes since."""
    parts = [read_parquet(spark, f"{root}/gold/changes", CHANGE_SCHEMA).where(F.col("step").between(gold_step + 1, step))]
    if gold_step:
        parts.append(read_parquet(spark, f"{root}/gold/sums", CHANGE_SCHEMA).where(F.col("step") == gold_step))
    changes = reduce(DataFrame.unionByName, parts)
    return changes.groupBy("brewery_type", "state").agg(F.sum("change").alias("breweries")).where("breweries > 0")


def add_up_changes(spark: SparkSession, root: str, gold_step: int, step: int) -> None:
    """Store the counts after a step, so that readers need no older changes."""
    _counts(spark, root, gold_step, step).withColumnRenamed("breweries", "change").write.mode("overwrite").parquet(f"{root}/gold/sums/step={step}")


def read_gold_current(spark: SparkSession, root: str) -> DataFrame:
    """The current directory's counts per group after the last finished merge: `brewery_type, state, breweries`."""
    done = merges(spark, root)
    if not done:
        return spark.createDataFrame([], "brewery_type string, state string, breweries long")
    return _counts(spark, root, done[-1].gold_step, done[-1].step)


def incremental_gold(spark: SparkSession, feed: DataFrame, runs: DataFrame, root: str, on_refreshed=None) -> DataFrame:
    """Merge the runs that are due one at a time into silver, refreshing gold with each merge.

    `on_refreshed(state, gold, run_id)` is called after each run with both tables.
    """
    def refreshed(state: DataFrame, run_id: int) -> None:
        on_refreshed(state, read_gold_current(spark, root), run_id)

    upsert_runs(spark, feed, runs, root, on_merged=on_refreshed and refreshed, with_groups=True)
    return read_gold_current(spark, root)


# ---------------------------------------------------------------- gold backfill

GOLD_BY_DATE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("brewery_type", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("qty_brewery_type_location", T.LongType()),
    T.StructField("logical_date", T.DateType())])


def backfill_gold(feed: DataFrame, runs: DataFrame, gold_path: str, first=None, last=None) -> str:
    """Rebuild the gold counts of each logical date in [first, last], replacing only those dates.

    Per date, the run started last supersedes the others. Stored partitioned by
    logical date; partitions of dates outside the range are left untouched.
    """
    present = feed.select("run_id").distinct()
    r = runs.join(present, "run_id")
    if first is not None:
        r = r.where(F.col("logical_date") >= F.lit(first).cast("date"))
    if last is not None:
        r = r.where(F.col("logical_date") <= F.lit(last).cast("date"))
    chosen = r.groupBy("logical_date").agg(F.max(F.struct("started_at", "run_id")).alias("w")).select(
        "logical_date", F.col("w.run_id").alias("run_id"))
    rows = feed.select("run_id", "brewery_type", "state").join(chosen, "run_id")
    blank_null = {c: F.when(F.col(c) != "", F.col(c)) for c in ("brewery_type", "state")}
    g = rows.withColumns(blank_null).groupBy("logical_date", "run_id", "brewery_type", "state").agg(
        F.count("brewery_type").alias("qty_brewery_type_location"))
    return replace_partitions(g.select(*GOLD_BY_DATE_SCHEMA.fieldNames()), gold_path, "logical_date")


def read_gold_by_date(spark: SparkSession, gold_path: str) -> DataFrame:
    """The gold-by-date table, logical date first."""
    return read_parquet(spark, gold_path, GOLD_BY_DATE_SCHEMA).select(
        "logical_date", "run_id", "brewery_type", "state", "qty_brewery_type_location")
