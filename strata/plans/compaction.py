"""Compact a partitioned Parquet table whose partitions lie in many small files.

Partitions with more files than their size needs are rewritten next to the table and
checked, and only then take the place of the old ones: the old folder is moved aside
and the new one moved in, so all rows exist at every moment. A job that stops between
the two moves is finished by the next one. The folders moved aside stay under
`_replaced`, hidden from readers; drop them when no reader needs them any more.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.files import read_parquet

TARGET_BYTES = 128 << 20


def partition_files(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """Each partition's folder name, value, number of data files and their bytes; no data is read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    folder = F.element_at(F.split("path", "/"), -2)
    return files.groupBy(partition, folder.alias("folder")).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def _crowded(files: DataFrame, target_bytes: int) -> DataFrame:
    """Partitions with more files than they need, and how many they need."""
    needed = F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1)).cast("long")
    return files.withColumn("needed", needed).where(F.col("files") > F.col("needed"))


class Folders:
    """Moves within the table's file system."""

    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self.path = context._jvm.org.apache.hadoop.fs.Path
        self.system = self.path(path).getFileSystem(context._jsc.hadoopConfiguration())

    def names(self, path: str) -> list[str]:
        return [s.getPath().getName() for s in self.system.listStatus(self.path(path))] if self.exists(path) else []

    def exists(self, path: str) -> bool:
        return self.system.exists(self.path(path))

    def move(self, path: str, to: str) -> None:
        target = self.path(to)
        self.system.mkdirs(target.getParent())
        if not self.system.rename(self.path(path), target):
            raise OSError(f"cannot move {path} to {to}")


def finish_stopped(spark: SparkSession, path: str) -> list[str]:
    """Move in the partitions that a stopped job had moved aside but not yet replaced."""
    folders, found = Folders(spark, path), []
    for run in folders.names(f"{path}/_replaced"):
        for name in folders.names(f"{path}/_replaced/{run}"):
            if not folders.exists(f"{path}/{name}"):
                folders.move(f"{path}/_compacted/{run}/{name}", f"{path}/{name}")
                found.append(name)
    return found


def compact(spark: SparkSession, path: str, schema: T.StructType, partition: str, target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite every partition that holds more files than its data needs at the target size; returns how many were.

    Rows, repeated ones too, stay as they are, and compact partitions are not touched. A
    partition may shrink when rewritten and then need fewer files still, so the job goes
    on until there is nothing left to do, and a second run finds nothing. Nobody may write
    to the table meanwhile.
    """
    finish_stopped(spark, path)
    folders, rewritten = Folders(spark, path), set()
    while True:
        crowded = _crowded(partition_files(spark, path, partition), target_bytes).collect()  # a row per partition
        if not crowded:
            return len(rewritten)
        run = uuid.uuid4().hex[:12]
        first = list(accumulate((r["needed"] for r in crowded), initial=0))
        plan = spark.createDataFrame([(r[partition], r["needed"], at) for r, at in zip(crowded, first)],
                                     T.StructType([T.StructField("of", schema[partition].dataType)]).add("needed", "long").add("first", "long"))
        table = read_parquet(spark, path, schema)
        rows = table.join(F.broadcast(plan), F.col(partition).eqNullSafe(F.col("of")))
        # each new file has a task of its own, which thus never holds more than one file's rows
        file = (F.col("first") + F.monotonically_increasing_id() % F.col("needed")).cast("int")
        rows.withColumn("file", file).repartitionById(first[-1], "file").select(*schema.fieldNames()).write.partitionBy(partition).parquet(f"{path}/_compacted/{run}")
        new = read_parquet(spark, f"{path}/_compacted/{run}", schema)
        old_rows, new_rows = (dict(t.groupBy(partition).count().collect()) for t in (table, new))
        if any(old_rows[r[partition]] != new_rows.get(r[partition]) for r in crowded):
            raise RuntimeError("the table changed while it was compacted; nothing was replaced")
        for name in (r["folder"] for r in crowded):
            folders.move(f"{path}/{name}", f"{path}/_replaced/{run}/{name}")
            folders.move(f"{path}/_compacted/{run}/{name}", f"{path}/{name}")
            rewritten.add(name)
