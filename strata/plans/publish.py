"""Publish gold run by run, as numbered versions behind a log.

A version is written first and becomes visible only when its entry is added to the
log, so readers never meet a half-written table, and a stopped publication is simply
repeated: it writes the same version again. The log also holds runs that were turned
down because their listing was too small to be whole, and restored versions.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.transforms import group_count
from strata.schema import GOLD_SCHEMA
from strata.sources.files import read_parquet
from strata.sources.sinks import replace_partitions

#: One entry per run judged or version restored; `version` is the one that readers get from then on.
LOG_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("entry", "run_id", "listed", "baseline_run_id", "baseline_listed")]
                          + [T.StructField("published", T.BooleanType()), T.StructField("restored", T.BooleanType()), T.StructField("version", T.LongType())])
VERSION_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("run_id", T.LongType()), *GOLD_SCHEMA])


def read_log(spark: SparkSession, root: str) -> list[Row]:
    """All entries in order: one per run or restoration, so as small as the run log."""
    try:
        return read_parquet(spark, f"{root}/log", LOG_SCHEMA).orderBy("entry").collect()
    except AnalysisException:
        return []  # nothing was published yet


def _append(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    """Add entries in a single file, which is there as a whole or not at all."""
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")


def judge(listed: Iterable[tuple[int, int]], baseline: tuple[int, int] | None, least_share: float | None) -> list[tuple]:
    """Judge runs in order: (run_id, listed, baseline_run_id, baseline_listed, published).

    A run is compared with the one published last before it, and is published if it lists
    at least `least_share` of that one's breweries, or if there is none. Without a share
    every run is published.
    """
    found = []
    for run_id, n in listed:
        accepted = baseline is None or least_share is None or n >= Decimal(str(least_share)) * baseline[1]
        found.append((run_id, n, *(baseline or (None, None)), accepted))
        baseline = (run_id, n) if accepted else baseline
    return found


def publish_runs(spark: SparkSession, feed: DataFrame, runs: DataFrame, root: str, least_share: float | None = None) -> None:
    """Publish the gold of every landed run that the log lacks, in order of start.

    However many runs are due, the feed is read once to count their breweries and once
    for the gold of those accepted. Runs turned down leave the published table as it is.
    """
    log = read_log(spark, root)
    judged = [e.run_id for e in log if not e.restored]
    due = feed.where(~F.col("run_id").isin(judged)) if judged else feed
    sizes = due.groupBy("run_id").agg(F.count_distinct("id").alias("n")).join(runs.select("run_id", "started_at"), "run_id")
    listed = [(r.run_id, r.n) for r in sizes.orderBy("started_at", "run_id").collect()]
    current = next((e for e in reversed(log) if e.published), None)
    version = max((e.version for e in log if e.version), default=0)
    entries = []
    for number, decision in enumerate(judge(listed, current and (current.run_id, current.listed), least_share), len(log) + 1):
        version += decision[-1]
        entries.append((number, *decision, False, version if decision[-1] else None))
    accepted = [(e[1], e[-1]) for e in entries if e[5]]
    if accepted:
        versions = spark.createDataFrame(accepted, "run_id long, version long")
        rows = due.select("run_id", *(F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("brewery_type", "state"))).join(F.broadcast(versions), "run_id")
        gold = group_count(rows, ("brewery_type", "state", "run_id", "version"))
        replace_partitions(gold.select(*VERSION_SCHEMA.fieldNames()), f"{root}/versions", "version")
    if entries:
        _append(spark, root, entries)


def published_gold(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The published gold table, or any version that was ever published."""
    log = [e for e in read_log(spark, root) if e.published]
    if version is None:
        version = log[-1].version if log else 0
    elif version not in {e.version for e in log}:
        raise ValueError(f"there is no version {version}")
    return all_versions(spark, root).where(F.col("version") == version).select(*GOLD_SCHEMA.fieldNames())


def all_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every published version with its run; one that is still being written is left out."""
    last = max((e.version for e in read_log(spark, root) if e.version), default=0)
    if not last:
        return spark.createDataFrame([], VERSION_SCHEMA)
    return read_parquet(spark, f"{root}/versions", VERSION_SCHEMA).where(F.col("version") <= last)


def restore(spark: SparkSession, root: str, version: int) -> None:
    """Make an earlier version the published one again; later runs are compared with its run."""
    log = read_log(spark, root)
    old = next((e for e in log if e.version == version and e.published), None)
    if old is None:
        raise ValueError(f"there is no version {version}")
    _append(spark, root, [(len(log) + 1, old.run_id, old.listed, None, None, True, True, version)])


def decisions(spark: SparkSession, root: str) -> DataFrame:
    """The stored decision on every run: its size, what it was compared with, and whether it was published."""
    log = read_parquet(spark, f"{root}/log", LOG_SCHEMA)
    return log.where(~F.col("restored")).select("run_id", "listed", "baseline_run_id", "baseline_listed", "published")
