"""Carry a table's other columns past an operator that only looks at `text`, whatever they are called."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """`row`, a struct of the columns to keep, and `text`."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in keep if c != "text")).alias("row"), "text")


def unpacked(found: DataFrame, keep: Sequence[str], *new: Column) -> DataFrame:
    """The kept columns in their order, then new ones."""
    return found.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in keep), *new)
