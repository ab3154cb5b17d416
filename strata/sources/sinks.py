"""Table writers.

Partitioned writes first rebalance rows on the partition key, so each partition
value is written by a few tasks instead of every task writing a file for every
value it happens to hold; adaptive execution splits a hot value over several
tasks. Overwrites are static: the whole table is replaced whatever the session's
partitionOverwriteMode says, so no partition of an earlier write survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _rebalanced(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows grouped by partition value before writing; unpartitioned tables are written as they are."""
    return df.hint("rebalance", *keys) if keys else df


def write_partitioned(df: DataFrame, path: str, partition_by: str | list[str] | None = None,
                      fmt: str = "parquet") -> str:
    """Replace the whole table at `path`, partitioned by the given column(s).

    Returns the table path, which is what the next stage should read.
    """
    keys = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    writer = (_rebalanced(df, keys).write.format(fmt).mode("overwrite")
              .option("partitionOverwriteMode", "static"))
    if fmt == "csv":
        writer = (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.save(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: str | list[str],
                       fmt: str = "parquet") -> str:
    """Write `df` into the table at `path`, replacing only the partitions it holds.

    Other partitions are left untouched, so reloading one run or one date is
    idempotent and does not disturb the rest of the table.
    """
    keys = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (_rebalanced(df, keys).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).save(path))
    return path


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace an unpartitioned table at `path` in any format Spark can write."""
    return write_partitioned(df, path, None, fmt)


#: About 100 MB of JSON.
ROWS_PER_FILE = 250_000


def write_json_lines(df: DataFrame, path: str) -> str:
    """Replace the folder at `path` with JSON Lines files, one object per row.

    Null fields are written as null, so a reader inferring the schema still sees
    every column. The names of all fields stand in every line, so files are compressed;
    as compressed files are read whole, none gets more than ROWS_PER_FILE rows, which
    keeps the landing splittable.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("ignoreNullFields", "false").option("compression", "gzip")
     .option("maxRecordsPerFile", ROWS_PER_FILE).json(path))
    return path
