"""Token counts of documents in flat token files that have no index.

A token file is nothing but ids, with a separator id after each document, and a
corpus is the files of a folder in the order of their names. Blocks of ids are
searched for separators independently; a document may begin in one block and end
many blocks or files later. What a block needs from those before it are two numbers,
the ids so far and the place of the last separator, and both are running totals. They
come from a prefix scan: totals per range of blocks first, then within each range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FOUND = "path string, block long, size long, n long, last long, ends binary"


def _search(separator: int, width: int, block: int):
    """Read one block of a file at a time and find its separators: how many, the last one's place, and all places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            for path, k in zip(batch["path"].to_pylist(), batch["block"].to_pylist(), strict=True):
                system, name = FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    content = file.read_at(width * block, width * block * k)
                ids = np.frombuffer(content, f"<u{width}", len(content) // width)
                ends = np.flatnonzero(ids == separator).astype("<i8")
                row = (path, k, len(ids), len(ends), int(ends[-1]) + 1 if len(ends) else None, ends.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], ["path", "block", "size", "n", "last", "ends"])
    return run


def with_running_totals(blocks: DataFrame) -> DataFrame:
    """Add to each block what lies before it: `offset` (ids), `documents` (separators) and `since` (end of the last separator).

    The last block also has `final`, so that ids after the last separator are not lost.
    """
    ranges = blocks.repartitionByRange("path", "block").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    inside = Window.partitionBy("part").orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    local = ranges.withColumns({"offset": F.coalesce(F.sum("size").over(inside), F.lit(0)), "documents": F.coalesce(F.sum("n").over(inside), F.lit(0))})
    local = local.withColumn("end", F.col("offset") + F.col("last"))
    local = local.withColumn("since", F.max("end").over(inside))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    totals = local.groupBy("part").agg(F.sum("size").alias("size"), F.sum("n").alias("n"), F.max("end").alias("end"))
    totals = totals.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ids"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs"),
                           "end", (F.col("part") == F.max("part").over(Window.partitionBy())).alias("last_part"))
    totals = totals.withColumn("old", F.coalesce(F.max(F.col("ids") + F.col("end")).over(before), F.lit(0)))
    newest = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("path"), F.desc("block"))) == 1
    return local.drop("end").join(totals.drop("end"), "part").select(
        "ends", "size", (F.col("offset") + F.col("ids")).alias("offset"), (F.col("documents") + F.col("docs")).alias("documents"),
        F.coalesce(F.col("since") + F.col("ids"), "old").alias("since"), (F.col("last_part") & newest).alias("final"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ends, size, offset, number, since, final in zip(*(batch[c].to_pylist() for c in ("ends", "size", "offset", "documents", "since", "final")), strict=True):
            ends = np.frombuffer(ends, "<i8") + offset
            if final and (ends[-1] + 1 if len(ends) else since) < offset + size:
                ends = np.append(ends, offset + size)
            starts = np.concatenate(([since], ends + 1))[:len(ends)]
            yield pa.RecordBatch.from_arrays([pa.array(number + np.arange(len(ends))), pa.array(starts), pa.array(ends - starts)],
                                             ["document", "start", "n_tokens"])


def token_counts(spark: SparkSession, path: str, separator: int, width: int = 2, block: int = 1 << 20) -> DataFrame:
    """Count the tokens of every document in the token files of a folder.

    Ids are little-endian and `width` bytes wide. Returns `document` (numbered from 0 in
    stream order), `start` (the number of ids before it, separators included) and
    `n_tokens` (without its separator). Two separators in a row enclose an empty
    document; ids after the last separator are a document too. Files of any size are
    read in blocks of `block` ids, so the executors must reach the folder themselves, by a
    path that PyArrow knows (a shared disk, HDFS or an object store).
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / (width * block)))).alias("block"))
    blocks = ranges.repartition("path", "block").mapInArrow(_search(separator, width, block), FOUND)
    return with_running_totals(blocks).mapInArrow(_count, "document long, start long, n_tokens long")
