"""The layered refresh of one extraction run: landing, bronze, silver and gold.

Each stage reads the stored output of the one before, replaces its own table
and hands the table path (not the layer root) to the next stage. Progress is
recorded per stage, so a stopped refresh can resume where it stopped.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from strata.functions.text import parse_number
from strata.operators import pages as P
from strata.operators.transforms import GOLD_COUNT, cast_columns, dedup_latest, group_count
from strata.schema import SILVER_SCHEMA, SOURCE_FIELDS, SOURCE_SCHEMA
from strata.sources.files import read_json, read_parquet
from strata.sources.sinks import write_partitioned

log = logging.getLogger(__name__)

STAGES = ["landing", "bronze", "silver", "gold"]

# Landed lines carry the record's own fields plus its page and position.
LANDING_READ_SCHEMA = T.StructType(
    [T.StructField("_page", T.IntegerType()), T.StructField("_pos", T.IntegerType())]
    + SOURCE_SCHEMA.fields + [T.StructField("run_id", T.LongType())]
)


class EmptyExtraction(RuntimeError):
    """Pages failed and none held data: landing would replace good data with nothing."""


def check_paths(source: str, target: str) -> None:
    """Refuse a stage whose input and output folders overlap."""
    a, b = source.rstrip("/") + "/", target.rstrip("/") + "/"
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"input {source!r} and output {target!r} overlap")


@dataclass(frozen=True)
class LayerPaths:
    """Where each layer of a refresh lives under one root folder."""

    root: str
    table: str = "breweries"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing/{self.table}"

    def landing_run(self, run_id: int) -> str:
        return f"{self.landing}/run_id={int(run_id)}"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/{self.table}"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/{self.table}"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/{self.table}"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress/{self.table}"


# ---------------------------------------------------------------- landing

def landing_lines(elements: DataFrame) -> DataFrame:
    """`run_id, value`: each record as one JSON object line with all its own fields,
    led by its page (`_page`) and position (`_pos`)."""
    obj = F.col("text")
    rest = F.when(obj == "{}", F.lit("}")).otherwise(F.concat(F.lit(","), obj.substr(F.lit(2), F.length(obj))))
    line = F.concat(F.lit('{"_page":'), F.col("page").cast("string"),
                    F.lit(',"_pos":'), F.col("pos").cast("string"), rest)
    return elements.select("run_id", line.alias("value"))


def landing_job(spark: SparkSession, pages: DataFrame, landing_path: str,
                run_ids: list[int] | None = None, on_error: str = "skip") -> DataFrame:
    """Land the records of each run's kept data pages as JSON Lines, one folder per run.

    Only the landed runs' folders are replaced; one whose listing is empty gets an
    empty folder. A run whose pages failed with none
    holding data is refused (its previous landing stays) and reported by raising
    `EmptyExtraction` after the other runs are landed. With `on_error="skip"`
    failed pages are skipped and counted; with `"fail"` any failed page stops
    the job before anything is written. Returns the extraction totals, one row per run.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    if run_ids is not None:
        pages = pages.where(F.col("run_id").isin([int(r) for r in run_ids]))
    facts = P.page_facts(pages).checkpoint(eager=True)
    totals = P.run_totals(facts)
    if on_error == "fail":
        failing = [r.run_id for r in totals.where(F.col("failed_pages") > 0).select("run_id").collect()]
        if failing:
            raise RuntimeError(f"runs {failing}: pages failed; nothing was landed")
    refused = [r.run_id for r in totals.where(
        (F.col("failed_pages") > 0) & (F.col("data_pages") == 0)).select("run_id").collect()]
    for r in totals.where(~F.col("end_seen")).select("run_id").collect():
        log.warning("run %s: no end page seen; the listing may continue past the last page", r.run_id)
    kept = P.before_end(facts.where(~F.col("run_id").isin(refused)))
    lines = landing_lines(P.record_elements(pages.join(kept.select("fetch_id"), "fetch_id", "left_semi")))
    (lines.hint("rebalance", "run_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").text(landing_path))
    # a dynamic overwrite leaves the folders of runs without records as they were
    for r in totals.where(F.col("total_items") == F.col("dropped_elements")).select("run_id").collect():
        if r.run_id not in refused:
            spark.createDataFrame([], "value string").write.mode("overwrite").text(f"{landing_path}/run_id={int(r.run_id)}")
    if refused:
        raise EmptyExtraction(f"runs {refused}: pages failed and none held data; landing kept")
    return totals


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """Landed records: `run_id, page, pos` and the sixteen source fields."""
    df = spark.read.schema(LANDING_READ_SCHEMA).json(landing_path)
    return df.select("run_id", F.col("_page").alias("page"), F.col("_pos").alias("pos"), *SOURCE_FIELDS)


# ---------------------------------------------------------------- layers

def bronze_job(spark: SparkSession, landing_path: str, bronze_path: str,
               schema: T.StructType = SOURCE_SCHEMA, partition: str = "brewery_type") -> str:
    """Landed JSON to bronze: the declared text schema, partitioned Parquet, whole table replaced."""
    check_paths(landing_path, bronze_path)
    return write_partitioned(read_json(spark, landing_path, schema), bronze_path, partition)


def silver_job(spark: SparkSession, bronze_path: str, silver_path: str,
               schema: T.StructType = SOURCE_SCHEMA, partition: str = "state",
               coordinates=("longitude", "latitude"), dedup_keys=None, dedup_order=None) -> str:
    """Bronze to silver: coordinates parsed to doubles each from its own text, partitioned anew.

    No rows are filtered. Optionally (off by default) keeps one row per
    `dedup_keys` group, the greatest by `dedup_order`.
    """
    check_paths(bronze_path, silver_path)
    silver = cast_columns(read_parquet(spark, bronze_path, schema), coordinates)
    if dedup_keys:
        silver = dedup_latest(silver, dedup_keys, dedup_order or [])
    return write_partitioned(silver, silver_path, partition)


def gold_schema(silver_schema: T.StructType, keys) -> T.StructType:
    """The gold table's schema: the key columns' types from silver, then the count."""
    by_name = {f.name: f for f in silver_schema.fields}
    return T.StructType([by_name[k] for k in keys] + [T.StructField(GOLD_COUNT, T.LongType())])


def gold_job(spark: SparkSession, silver_path: str, gold_path: str,
             keys=("brewery_type", "state"), partition: str = "state",
             view: str = "gold_dataframe", silver_schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """Silver to gold: count per key group, store once, expose the stored table to SQL.

    The aggregate is computed once, by the write; the view and every preview
    read the stored table, which stays registered in the open session.
    """
    check_paths(silver_path, gold_path)
    silver = read_parquet(spark, silver_path, silver_schema)
    write_partitioned(group_count(silver, keys), gold_path, partition)
    stored = read_parquet(spark, gold_path, gold_schema(silver_schema, keys))
    stored.createOrReplaceTempView(view)
    return stored


# ---------------------------------------------------------------- progress

def _write_marker(spark: SparkSession, paths: LayerPaths, run_id: int, stage: str, done: bool) -> None:
    rows = [(True,)] if done else []
    marker = spark.createDataFrame(rows, "done boolean").withColumn("finished_at", F.current_timestamp())
    marker.coalesce(1).write.mode("overwrite").parquet(
        f"{paths.progress}/run_id={int(run_id)}/stage={stage}")


def reset_progress(spark: SparkSession, paths: LayerPaths, run_id: int, stage: str) -> None:
    """Forget the stages from `stage` on: an empty marker replaces each one."""
    for s in STAGES[STAGES.index(stage):]:
        _write_marker(spark, paths, run_id, s, False)


def finished_stages(spark: SparkSession, paths: LayerPaths, run_id: int) -> list[str]:
    """Stages of `run_id` recorded as finished, in run order."""
    try:
        markers = spark.read.parquet(f"{paths.progress}/run_id={int(run_id)}")
        got = {r.stage for r in markers.where("done").select("stage").distinct().collect()}
    except AnalysisException:
        got = set()
    return [s for s in STAGES if s in got]


def run_stages(spark: SparkSession, pages: DataFrame, paths: LayerPaths, run_id: int,
               stages=STAGES) -> DataFrame | None:
    """Run the given stages of one run's refresh in order, recording each as it finishes.

    Returns the stored gold table when the gold stage ran, else None.
    """
    out = None
    for stage in stages:
        if stage == "landing":
            totals = landing_job(spark, pages, paths.landing, [run_id])
            for t in totals.collect():
                log.info("run %s: last page %s, %s data pages, %s failed pages, %s records, %s dropped, end seen %s",
                         t.run_id, t.last_page, t.data_pages, t.failed_pages, t.total_items, t.dropped_elements,
                         t.end_seen)
        elif stage == "bronze":
            bronze_job(spark, paths.landing_run(run_id), paths.bronze)
        elif stage == "silver":
            silver_job(spark, paths.bronze, paths.silver)
        elif stage == "gold":
            out = gold_job(spark, paths.silver, paths.gold)
        _write_marker(spark, paths, run_id, stage, True)
    return out


def full_refresh(spark: SparkSession, pages: DataFrame, root: str, run_id: int) -> DataFrame:
    """All four stages of one run, from API pages to gold; returns the stored gold table."""
    paths = LayerPaths(root)
    reset_progress(spark, paths, run_id, "landing")
    return run_stages(spark, pages, paths, run_id, STAGES)


def resume_refresh(spark: SparkSession, pages: DataFrame, root: str, run_id: int, stage: str) -> DataFrame:
    """Restart a stopped refresh at `stage`, reading the stored earlier layers.

    Stages before `stage` must be recorded as finished; they are not rerun.
    `stage` and every later stage run again and replace their whole tables, so a
    layer half written by the stopped attempt is discarded.
    """
    paths = LayerPaths(root)
    needed = STAGES[: STAGES.index(stage)]
    done = finished_stages(spark, paths, run_id)
    missing = [s for s in needed if s not in done]
    if missing:
        raise RuntimeError(f"run {run_id}: stages {missing} have not finished; resume from {missing[0]}")
    reset_progress(spark, paths, run_id, stage)
    return run_stages(spark, pages, paths, run_id, STAGES[STAGES.index(stage):])


def resume_point(spark: SparkSession, root: str, run_id: int) -> str | None:
    """The first stage of `run_id` not recorded as finished, or None when all are."""
    done = finished_stages(spark, LayerPaths(root), run_id)
    for s in STAGES:
        if s not in done:
            return s
    return None


def default_pages_run(pages: DataFrame) -> int:
    """The latest run whose pages reached an end page (else the latest run)."""
    row = P.page_facts(pages).groupBy("run_id").agg(F.max(F.col("page_class") == "end").alias("ended")).orderBy(
        F.desc("ended"), F.desc("run_id")).first()
    return int(row.run_id)


# ---------------------------------------------------------------- reconciliation

def reconcile_layers(spark: SparkSession, landing: DataFrame, bronze_path: str, silver_path: str,
                     gold_path: str, fail: bool = True) -> DataFrame:
    """Compare a run's stored layers with its landed records, one row per check.

    Checks: bronze and silver row counts, the gold total against landed rows with
    a type, the gold groups against distinct (type, state) pairs ('' read as
    null), and parsed longitudes. Raises when a check fails and `fail` is set.
    """
    bronze = read_parquet(spark, bronze_path, SOURCE_SCHEMA)
    silver = read_parquet(spark, silver_path, SILVER_SCHEMA)
    gold = read_parquet(spark, gold_path, gold_schema(SILVER_SCHEMA, ("brewery_type", "state")))
    blank_null = {c: F.when(F.col(c) != "", F.col(c)) for c in ("brewery_type", "state")}
    exp = landing.withColumns(blank_null).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("brewery_type").alias("typed"),
        F.count_distinct(F.struct("brewery_type", "state")).alias("groups"),
        F.count(parse_number(F.col("longitude"))).alias("lons")).first()
    b = bronze.agg(F.count(F.lit(1)).alias("n")).first().n
    s = silver.agg(F.count(F.lit(1)).alias("n"), F.count("longitude").alias("lons")).first()
    g = gold.agg(F.count(F.lit(1)).alias("n"), F.sum(GOLD_COUNT).alias("total")).first()
    rows = [("bronze_rows", exp.rows, b), ("silver_rows", exp.rows, s.n),
            ("gold_total", exp.typed, g.total or 0), ("gold_groups", exp.groups, g.n),
            ("silver_longitudes", exp.lons, s.lons)]
    out = spark.createDataFrame([(c, int(e), int(a), int(e) == int(a)) for c, e, a in rows],
                                "check string, expected long, actual long, passed boolean")
    failed = [c for c, e, a in rows if int(e) != int(a)]
    if failed and fail:
        raise RuntimeError(f"layer checks failed: {failed}")
    return out
