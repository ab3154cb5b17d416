"""Near-duplicate embeddings by counting collisions on random lines.

Every vector is projected on many random lines. On one line two similar vectors
lie close together, and so do many others by chance; but over all lines, similar
vectors fall into each other's window far more often. The expected count at the
similarity threshold is known exactly, so the least count that a pair must reach
is set for the recall wanted, and the cosine is computed in double precision only
for pairs that reach it.

To avoid looking at all pairs, vectors first meet in cells: a cell is a slab of
equal width on each of a few lines, and there are as many tables of cells as the
same recall asks for. The lines per table grow with the logarithm of the number of
vectors, which keeps cells small. A pair is counted in the first table in which it
shares a cell, so each link counts once, and only counts and the edges of a
spanning forest leave a task. Large cells are compared in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, comb, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import blocks_of, by_group, pair_blocks, roots, whole_groups
from strata.operators.components import connected_components
from strata.session import new_work_path

LINES = 24
WIDTH = 1.5
#: Chance that a pair at the threshold is missed, for the cells and for the counts.
MISS = 1e-5


def same_slab(spread: float) -> float:
    """Chance that two points with a normal difference of this spread share a randomly placed slab."""
    z = WIDTH / spread
    return erf(z / sqrt(2)) - spread / WIDTH * sqrt(2 / pi) * (1 - exp(-z * z / 2))


def least_count(spread: float, window: float) -> int:
    """The highest count of window collisions that a pair with this spread misses with a chance of at most MISS."""
    p = erf(window / spread / sqrt(2))
    below, k = 0.0, 0
    while (below := below + comb(LINES, k) * p ** k * (1 - p) ** (LINES - k)) < MISS:
        k += 1
    return k


def _cells(lines: int, tables: int, seed: int):
    """Valid vectors with a name for equal ones and their cell in every table; others without."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            vectors = batch["embedding"].to_numpy(zero_copy_only=False)
            names, raw, cells = [], [], []
            for v in vectors:
                v = np.array([] if v is None else v, np.float64)
                size = np.sqrt(v @ v) if len(v) and np.isfinite(v).all() else 0.0
                if not 0 < size < np.inf:
                    names.append(None), raw.append(None), cells.append(None)
                    continue
                if len(v) not in directions:
                    draw = np.random.default_rng([seed, len(v)])
                    directions[len(v)] = draw.normal(size=(len(v), lines * tables)), draw.uniform(0, WIDTH, lines * tables)
                names.append(hashlib.blake2b(v.tobytes(), digest_size=16).digest())
                raw.append(v.tobytes())
                cells.append(v / size)
            ok = [k for k, c in enumerate(cells) if c is not None]
            for d in {len(cells[k]) for k in ok}:
                mine = [k for k in ok if len(cells[k]) == d]
                way, shift = directions[d]
                for a in range(0, len(mine), 1000):
                    slab = np.floor((np.stack([cells[k] for k in mine[a:a + 1000]]) @ way + shift) / WIDTH).astype(np.int64)
                    mixed = np.full((len(slab), tables), d, np.int64)
                    for j in range(lines):
                        mixed = mixed * np.int64(0x5851F42D4C957F2D) + slab[:, j::lines] * np.int64(2) + np.int64(1)
                        mixed ^= mixed >> np.int64(29)
                    for k, row in zip(mine[a:a + 1000], mixed, strict=True):
                        cells[k] = row.tobytes()
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(names, pa.binary()), pa.array(raw, pa.binary()), pa.array(cells, pa.binary())],
                                             ["vec_id", "name", "vector", "cells"])
    return run


def _meetings(tables: int):
    """The cell of each vector in each table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([batch["name"].take(pa.array(np.repeat(np.arange(batch.num_rows), tables))),
                                              pa.array(np.tile(np.arange(tables, dtype=np.int32), batch.num_rows)), pa.array(cells)],
                                             ["name", "table", "cell"])
    return run


def _compare(threshold: float, seed: int):
    """Count links within cells: per vector the linked vectors, and a spanning forest of the links."""
    spread = sqrt(2 - 2 * threshold)
    window = 2 * spread
    least = least_count(spread, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways: dict[int, np.ndarray] = {}
        for whole, bounds in whole_groups(batches, ["table", "cell", "low", "high"]):
            names, copies, blocks = whole["name"].to_pylist(), whole["copies"].to_numpy(), whole["block"].to_numpy()
            table, apart = whole["table"].to_numpy(), whole["low"].to_numpy() != whole["high"].to_numpy()
            counts, src, dst = np.zeros(len(names), np.int64), [], []
            for s, e in zip(bounds[:-1], bounds[1:], strict=True):
                v = [np.frombuffer(x.as_py(), np.float64) for x in whole["vector"].slice(s, e - s)]
                if e - s < 2 or len({len(x) for x in v}) > 1:
                    continue
                v = np.stack(v)
                v = v / np.sqrt((v * v).sum(1, keepdims=True))
                if v.shape[1] not in ways:
                    ways[v.shape[1]] = np.random.default_rng([seed + 1, v.shape[1]]).normal(size=(v.shape[1], LINES))
                at = (v @ ways[v.shape[1]]).astype(np.float32)
                cells = np.frombuffer(b"".join(x.as_py() for x in whole["cells"].slice(s, e - s)), np.int64).reshape(e - s, -1)
                links = []
                for a in range(0, e - s, 256):
                    met = np.zeros((min(256, e - s - a), e - s), np.uint8)
                    for j in range(LINES):
                        met += np.abs(at[a:a + 256, j, None] - at[None, :, j]) <= window
                    x, y = np.nonzero(met >= least)
                    x += a
                    use = (x < y) & ((blocks[s + x] != blocks[s + y]) if apart[s] else True)
                    x, y = x[use], y[use]
                    for k in range(0, len(x), 50_000):
                        i, j = x[k:k + 50_000], y[k:k + 50_000]
                        close = (v[i] * v[j]).sum(1) >= threshold
                        i, j = i[close], j[close]
                        new = ~(cells[i, :table[s]] == cells[j, :table[s]]).any(1)
                        links.append((i[new], j[new]))
                x, y = (np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64) for c in (zip(*links, strict=True) if links else ((), ())))
                np.add.at(counts, s + x, copies[s + y])
                np.add.at(counts, s + y, copies[s + x])
                root = roots(e - s, x, y)
                moved = np.flatnonzero(root != np.arange(e - s))
                src += (s + moved).tolist()
                dst += (s + root[moved]).tolist()
            some = np.flatnonzero(counts).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[k] for k in some + src], pa.binary()), pa.array([*counts[some].tolist(), *[0] * len(src)], pa.int64()),
                 pa.array([*[None] * len(some), *(names[k] for k in dst)], pa.binary())], ["src", "n", "dst"])
    return run


def embedding_links(vectors: DataFrame, threshold: float = 0.95, block: int = 2000, seed: int = 11) -> DataFrame:
    """Link vectors with a cosine of `threshold` or more, and find the groups that links connect.

    Input: `vec_id, embedding` (an array of numbers); other columns are ignored.
    Returns one row per input row: `vec_id, n_links` (other rows linked directly),
    `component_id` (the smallest vec_id reachable) and `kept` (whether it is the row's own).

    A vector that is null, empty or zero, or has a null or non-finite component, is
    linked with nothing; vectors of different lengths are never linked. A null vec_id
    names a component only if all its members lack one. A pair right at the threshold
    is missed with a chance of 2 in 100,000, closer ones with a smaller one.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    far, near = same_slab(sqrt(2)), same_slab(sqrt(2 - 2 * threshold))
    lines = max(4, ceil(log(max(n, 2) / 200) / -log(far)))
    tables = ceil(log(MISS) / log(1 - near ** lines))
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema, path = f"vec_id {id_type}, name binary, vector binary, cells binary", new_work_path(spark, "cells")
    vectors.select("vec_id", "embedding").mapInArrow(_cells(lines, tables, seed), schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    copies = stored.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    distinct = stored.select("name", "vector", "cells").where("name IS NOT NULL").dropDuplicates(["name"]).join(copies.drop("first"), "name")
    meetings = distinct.select("name", "cells").mapInArrow(_meetings(tables), "name binary, table int, cell long")
    shared = meetings.groupBy("table", "cell").count().where("count > 1").select("table", "cell", blocks_of(F.col("count"), block))
    members = pair_blocks(meetings.join(shared, ["table", "cell"]).join(distinct, "name"), "name")
    found = (by_group(members, "table", "cell", "low", "high", order="name")
             .mapInArrow(_compare(threshold, seed), "src binary, n long, dst binary").checkpoint(eager=True))

    linked = found.groupBy(F.col("src").alias("name")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.select("src", "dst").where("dst IS NOT NULL"))
    placed = copies.join(linked, "name", "left").join(groups.withColumnRenamed("vertex", "name"), "name", "left").select(
        "name", "first", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "name").alias("label"))
    smallest = placed.groupBy("label").agg(F.min("first").alias("component_id")).checkpoint()
    out = stored.select("vec_id", "name").join(placed.join(smallest, "label").select("name", "n_links", "component_id"), "name", "left")
    component = F.when(F.col("name").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.col("vec_id").eqNullSafe(component).alias("kept"))
