"""Row-level transforms, grouping, deduplication and ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import parse_number

GOLD_COUNT = "qty_brewery_type_location"


def cast_columns(df: DataFrame, columns=("longitude", "latitude")) -> DataFrame:
    """Replace each text column with its value as a double, parsed from itself.

    Bad text becomes null instead of raising; other columns keep their place.
    """
    return df.withColumns({c: parse_number(F.col(c)) for c in columns})


def group_count(df: DataFrame, keys=("brewery_type", "state"), alias: str = GOLD_COUNT,
                count_rows: bool = False) -> DataFrame:
    """Group by `keys` exactly as stored and count the non-null values of the first key.

    A group whose first key is null therefore counts 0; with `count_rows` every
    row counts. Partial aggregation runs before the shuffle, so a hot key is
    collapsed map-side.
    """
    keys = list(keys)
    measure = F.count(F.lit(1)) if count_rows else F.count(F.col(keys[0]))
    return df.groupBy(*keys).agg(measure.alias(alias))


def latest_per_key(df: DataFrame, keys, order, earliest: bool = False) -> DataFrame:
    """Keep one whole row per key: the greatest (or least) by the `order` columns.

    Implemented as a grouped max over a struct led by the ordering columns, so
    it aggregates partially before the shuffle; a key holding a third of all rows
    costs no more than any other. Nulls in an ordering column rank lowest (they
    lose to any value). Rows equal in the ordering columns are separated by the
    remaining columns, which makes the choice deterministic.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = (F.min if earliest else F.max)(packed).alias("__row")
    out = df.groupBy(*keys).agg(agg)
    return out.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in order + rest]).select(*df.columns)


def rank_versions(df: DataFrame, keys=("id", "run_id"), order=None, name: str = "rn") -> DataFrame:
    """Number the rows of each key group 1, 2, ... in the given order.

    The default order is newest landing first (nulls last), then highest page
    and position. Rows are numbered by one global sort over (keys, order), which
    range-partitions across tasks, so a key group holding a third of all rows is
    spread over many tasks; a row's number is its position minus its group's
    first position, plus one.
    """
    keys = list(keys)
    if order is None:
        order = (F.desc_nulls_last("landed_at"), F.desc("page"), F.desc("pos"))
    numbered = with_position(df, [F.asc_nulls_first(k) for k in keys] + list(order), "__pos")
    starts = numbered.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(F.min("__pos").alias("__start"))
    cond = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys]
    out = numbered.join(starts, cond).withColumn(name, (F.col("__pos") - F.col("__start") + 1).cast("long"))
    return out.select(*df.columns, name)


def dedup_latest(df: DataFrame, keys=("id", "run_id"), order=("landed_at", "page", "pos")) -> DataFrame:
    """Keep one whole row per key group: the newest by `order`, no helper column left."""
    return latest_per_key(df, keys, order)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sort `df` globally and number its rows 1..n in that order, without one-task windows.

    The sort is range-partitioned across tasks; each row is tagged with its task
    and in-task index, the tagged rows are checkpointed so counting and numbering
    see the same rows, and a position is its task's offset plus its index.
    """
    tagged = (df.orderBy(*order)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    pos = (F.coalesce(F.col("__offset"), F.lit(0))
           + (F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), 33)) + 1)
    out = tagged.join(F.broadcast(offsets), "__part").withColumn(name, pos)
    return out.select(name, *df.columns).orderBy(name)


def sort_keys_asc(df: DataFrame, keys=("brewery_type", "state")) -> DataFrame:
    """All rows ordered by the keys, ascending with nulls first, numbered from 1."""
    return with_position(df, [F.asc_nulls_first(k) for k in keys])


def sort_latest_desc(df: DataFrame, order: str = "landed_at") -> DataFrame:
    """Rows ordered newest first by `order` (nulls last), numbered from 1."""
    return with_position(df, [F.desc_nulls_last(order)])


def preview_top_n(df: DataFrame, order: list[Column], n: int = 20, name: str = "position") -> DataFrame:
    """The first `n` rows in the given order, numbered 1..n (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        name, *df.columns)
