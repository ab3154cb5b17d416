"""Pairwise work inside groups of any size: bounded blocks, and whole groups from sorted batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, member: str) -> DataFrame:
    """Deal each group out so that any two of its members meet in exactly one bounded place.

    Each row says into how many `blocks` its group is cut. Every pair of blocks
    gets a place of its own, named by the group and `low, high`; `block` is the
    row's own block. A group of one block is sent once.
    """
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), member), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (dealt.select("*", other)
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "other"))


def blocks_of(weight: Column, most: int) -> Column:
    """How many blocks of about `most` a group of this weight needs."""
    return F.ceil(weight / most).cast("int").alias("blocks")


def by_group(rows: DataFrame, *group: str, order: str) -> DataFrame:
    """Bring the rows of each group together in a single task, one after another and in order."""
    return rows.repartition(*group).sortWithinPartitions(*group, order)


def whole_groups(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from sorted batches, with the bounds of the groups in each."""
    kept: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        new = _changes(table, group)
        if kept and any(kept[-1][c][-1] != table[c][0] for c in group):
            yield _bounded(pa.concat_tables(kept), group)
            kept = []
        if len(new):
            yield _bounded(pa.concat_tables([*kept, table.slice(0, new[-1])]), group)
            kept, table = [], table.slice(new[-1])
        kept.append(table)
    if kept:
        yield _bounded(pa.concat_tables(kept), group)


def _changes(table: pa.Table, group: list[str]) -> np.ndarray:
    """Positions at which another group begins."""
    differs = np.zeros(max(0, table.num_rows - 1), bool)
    for name in group:
        column = table[name].combine_chunks()
        differs |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
    return np.flatnonzero(differs) + 1


def _bounded(table: pa.Table, group: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = table.combine_chunks()
    return table, np.concatenate(([0], _changes(table, group), [table.num_rows]))


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member reachable from each of n members over the links a-b."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        label = new[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    while (label[label] != label).any():
        label = label[label]
    return label


def spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of `count` numbers from `first`: the range's position, and each number."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.repeat(first - (np.cumsum(count) - count), count) + np.arange(len(owner))
