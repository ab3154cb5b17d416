"""Near-duplicate documents by SetSketch registers, confirmed on the whole shingle sets.

A document is the set of its distinct runs of five words. Each set is reduced to
registers: every register draws one exponential number per shingle, keeps the
smallest and stores its place on an exponentially spaced scale, so registers of
a union are the larger registers of its parts, and two sets agree in a register
about as often as their Jaccard similarity says. The steps are:

1. Documents with equal sets become one class, so copies cost one row.
2. Classes that agree in all registers of some band meet. The counts of larger,
   smaller and equal registers, with the known set sizes, give the likelihood of
   the similarity; pairs that the sketch rules out are dropped there.
3. What remains connected is a family. Its full sets are compared exactly, in
   bounded blocks, and only real links build the components.

At the threshold of 0.75 a pair misses every one of the 48 bands with a
probability of 2 in a million. Memory is bounded by the block size whatever the
size of a group; nothing is capped or sampled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import blocks_of, by_group, pair_blocks, roots, whole_groups
from strata.llm.words import ODD, SPACED, mix, slices, words
from strata.operators.components import connected_components
from strata.session import new_work_path

SHINGLE = 5
BAND, BANDS = 5, 48
REGISTERS = BAND * BANDS
#: Register k stands for minima near BASE ** -k / RATE.
BASE, RATE = 1.001, 20.0
SKETCH_TYPE = "doc_id {id}, text_hash long, n_shingles long, set_print binary, registers binary"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted prints of each text's distinct shingles; none for a text without words."""
    for first, last in slices(texts):
        found = words(texts.slice(first, last - first), SPACED)
        w = found.prints
        factors = [np.uint64(pow(int(ODD), k + 1, 1 << 64)) for k in range(SHINGLE)]
        whole = np.zeros(max(0, len(w) - SHINGLE + 1), np.uint64)
        for k, f in enumerate(factors):
            whole += w[k:k + len(whole)] * f
        whole = mix(whole)
        for a, b in zip(found.rows[:-1], found.rows[1:], strict=True):
            if b - a >= SHINGLE:
                yield np.unique(whole[a:b - SHINGLE + 1])
            else:  # the whole sequence is one shingle, apart from any of another length
                yield mix(np.array([sum(int(x) * int(f) for x, f in zip(w[a:b], factors, strict=False)) + int(b - a) & (1 << 64) - 1],
                                   np.uint64))[:b - a]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, one row per set.

    Instead of drawing a number for every shingle and register, each shingle sends
    out a stream of exponential arrivals, each to a register drawn at random; its
    first arrival at a register is the same exponential number. The streams stop
    where a register is still untouched with a probability of only e^-9.
    """
    n = np.array([len(s) for s in sets], np.int64)
    least = np.full(len(sets) * REGISTERS, np.inf)
    seed = np.concatenate([*sets, np.zeros(0, np.uint64)])
    base = np.repeat(np.arange(len(sets)) * REGISTERS, n)
    end = np.repeat((np.log(REGISTERS) + 9) / np.maximum(n, 1), n)
    at, step = np.zeros(len(seed)), 0
    while len(seed):
        step += 1
        drawn = mix(seed + np.uint64(step * int(ODD) & (1 << 64) - 1))
        at = at - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)) / REGISTERS
        on = np.flatnonzero(at < end)
        seed, base, end, at = seed[on], base[on], end[on], at[on]
        to = mix(drawn[on]) >> np.uint64(32)
        np.minimum.at(least, base + (to * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64), at)
    with np.errstate(divide="ignore"):
        level = np.floor(1 - np.log(least / RATE) / np.log(BASE))
    return np.clip(level, 0, 65535).astype("<u2").reshape(-1, REGISTERS)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, hashes = batch.columns
        done, sets = 0, []
        for k, one in enumerate(shingle_sets(texts), 1):
            sets.append(one)
            if k == len(texts) or sum(map(len, sets[-1:])) > 1 << 20 or len(sets) == 1000:
                prints = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(done, len(sets)), hashes.slice(done, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()),
                     pa.array([r.tobytes() for r in registers(sets)], pa.binary())],
                    ["doc_id", "text_hash", "n_shingles", "set_print", "registers"])
                done, sets = k, []


def plausible(more: np.ndarray, less: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the registers leave it open that two sets reach a similarity.

    `more` and `less` count the registers in which a's is larger or smaller. With
    set sizes known, similarity J makes these counts multinomial; a pair is ruled
    out if its most likely J is lower and explains the counts e^14 times better.
    """
    equal = REGISTERS - more - less
    u = n_a / (n_a + n_b)
    v = 1 - u
    top = np.minimum(u / v, v / u)

    def log_likelihood(j: np.ndarray) -> np.ndarray:
        return (more * np.log(np.maximum(u - v * j, 1e-12)) + less * np.log(np.maximum(v - u * j, 1e-12))
                + equal * np.log(np.maximum(j, 1e-12)))

    goal = percent / 100
    possible = top >= goal - 1e-9
    low, high = np.zeros(len(u)), np.minimum(top, goal)
    for _ in range(25):  # the log-likelihood is concave
        a, b = low + (high - low) / 3, high - (high - low) / 3
        rising = log_likelihood(a) < log_likelihood(b)
        low, high = np.where(rising, a, low), np.where(rising, high, b)
    return possible & (log_likelihood(low) - log_likelihood(np.minimum(top, goal)) < 14)


def _pairs(n: int, block: np.ndarray, same: bool, most: int = 20_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within one block, or between two, in bounded pieces."""
    if same:
        for a in range(n - 1):
            for b in range(a + 1, n, most):
                yield np.full(min(most, n - b), a), np.arange(b, min(n, b + most))
    else:
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block != block.min())
        for a in left:
            for b in range(0, len(right), most):
                yield np.full(min(most, len(right) - b), a), right[b:b + most]


def _likely(percent: int):
    """Links between classes that meet in a band and that their registers do not rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["key", "low", "high"]):
            names = table["set_print"].to_pylist()
            sizes = table["n_shingles"].to_numpy()
            blocks = table["block"].to_numpy()
            sketch = np.frombuffer(b"".join(table["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
            starts, lengths = bounds[:-1], np.diff(bounds)
            apart = table["low"].to_numpy() != table["high"].to_numpy()
            src, dst = [], []
            pending: list[tuple[np.ndarray, np.ndarray]] = []
            for s, n in zip(starts, lengths, strict=True):
                if apart[s] and len(np.unique(blocks[s:s + n])) < 2:
                    continue
                pending += [(a + s, b + s) for a, b in _pairs(n, blocks[s:s + n], not apart[s])]
                if sum(len(a) for a, _ in pending[-1:]) + 50 * len(pending) > 20_000:
                    _flush(pending, sketch, sizes, percent, src, dst)
            _flush(pending, sketch, sizes, percent, src, dst)
            a, b = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (src, dst))
            root = roots(len(names), a, b)
            moved = np.flatnonzero(root != np.arange(len(names)))
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in moved], pa.binary()),
                                              pa.array([names[i] for i in root[moved]], pa.binary())], ["src", "dst"])
    return run


def _flush(pending: list, sketch: np.ndarray, sizes: np.ndarray, percent: int, src: list, dst: list) -> None:
    if not pending:
        return
    a, b = (np.concatenate(x) for x in zip(*pending, strict=True))
    pending.clear()
    for k in range(0, len(a), 20_000):
        x, y = a[k:k + 20_000], b[k:k + 20_000]
        more, less = (sketch[x] > sketch[y]).sum(1), (sketch[x] < sketch[y]).sum(1)
        ok = plausible(more, less, sizes[x], sizes[y], percent)
        src.append(x[ok])
        dst.append(y[ok])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingle set, if it is the set that the row stands for."""
    for batch in batches:
        wanted = batch["set_print"].to_pylist()
        rows, kept, size = [], [], 0
        for k, s in enumerate(shingle_sets(batch["text"])):
            if hashlib.blake2b(s.tobytes(), digest_size=16).digest() == wanted[k]:
                rows.append(k)
                kept.append(s.tobytes())
                size += len(s)
            if size > 1 << 21 or k == len(wanted) - 1:
                part = batch.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([part["family"], part["blocks"], part["set_print"], pa.array(kept, pa.binary())],
                                                 ["family", "blocks", "set_print", "shingles"])
                rows, kept, size = [], [], 0


def _linked(percent: int):
    """Links between sets of a family that reach the similarity exactly."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["family", "low", "high"]):
            names, blocks = table["set_print"].to_pylist(), table["block"].to_numpy()
            apart = table["low"].to_numpy() != table["high"].to_numpy()
            src, dst = [], []
            for s, e in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"].slice(s, e - s)]
                a, b = similar(sets, percent)
                if apart[s]:
                    across = blocks[s + a] != blocks[s + b]
                    a, b = a[across], b[across]
                root = roots(e - s, a, b)
                moved = np.flatnonzero(root != np.arange(e - s))
                src += [names[s + i] for i in moved]
                dst += [names[s + i] for i in root[moved]]
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.binary()), pa.array(dst, pa.binary())], ["src", "dst"])
    return run


def similar(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of sets with 100 * intersection >= percent * union, counted over an inverted index."""
    n = np.array([len(s) for s in sets], np.int64)
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        hit = 100 * both >= percent * (n.sum() - both)
        return np.zeros(int(hit), np.int64), np.ones(int(hit), np.int64)
    owner = np.repeat(np.arange(len(sets)), n)
    _, term, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = owner[np.argsort(term, kind="stable")]
    first = np.concatenate(([0], np.cumsum(count)))
    left, right = [], []
    for a, begin in enumerate(np.cumsum(n) - n):
        mine = term[begin:begin + n[a]]
        mine = mine[count[mine] > 1]
        length = count[mine]
        spots = np.repeat(first[mine] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        both = np.bincount(holders[spots], minlength=len(sets))
        hit = np.flatnonzero(100 * both >= percent * (n[a] + n - both))
        hit = hit[hit > a]
        left.append(np.full(len(hit), a))
        right.append(hit)
    return np.concatenate(left), np.concatenate(right)


def _placed(docs: DataFrame, percent: int, block: int, block_shingles: int) -> DataFrame:
    """Each row's group: `doc_id, text_hash, n_shingles, component`; a text without shingles has no component."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    path = new_work_path(spark, "sketches")
    docs.select("*", F.xxhash64("text")).mapInArrow(_sketches, SKETCH_TYPE.format(id=id_type)).write.parquet(path)
    sketches = spark.read.schema(SKETCH_TYPE.format(id=id_type)).parquet(path)

    # sets of one or two shingles are similar only if they are equal
    classes = (sketches.where("n_shingles > 2").select("set_print", "n_shingles", "registers").dropDuplicates(["set_print"])
               .withColumn("short", F.xxhash64("set_print")))  # two classes with one short name merely meet more often
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(
        b, F.substring("registers", b * (2 * BAND) + 1, F.lit(2 * BAND)))))
    keyed = classes.select("short", band.alias("key"))
    met = keyed.groupBy("key").count().where("count > 1").select("key", blocks_of(F.col("count"), block))
    members = keyed.join(met, "key").join(classes, "short").drop("short")
    likely = by_group(pair_blocks(members, "set_print"), "key", "low", "high", order="set_print").mapInArrow(_likely(percent), "src binary, dst binary")
    families = connected_components(likely).select(F.col("vertex").alias("set_print"), F.col("label").alias("family"))

    # one row stands for a class; ids can be missing or repeated, so its text is found by its hash as well
    chosen = (sketches.select("set_print", "n_shingles", F.struct("doc_id", "text_hash").alias("row")).join(families, "set_print")
              .groupBy("set_print", "family").agg(F.min("row").alias("row"), F.first("n_shingles").alias("n"))
              .select("set_print", "family", "n", F.col("row.doc_id").alias("id"), F.col("row.text_hash").alias("hash"))).checkpoint(eager=True)
    weight = F.greatest(F.count(F.lit(1)) / block, F.sum("n") / block_shingles)
    chosen = chosen.join(chosen.groupBy("family").agg(blocks_of(weight, 1)), "family")
    sets = (docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))).select("family", "blocks", "set_print", "text")
            .mapInArrow(_full_sets, "family binary, blocks int, set_print binary, shingles binary"))
    links = by_group(pair_blocks(sets, "set_print"), "family", "low", "high", order="set_print").mapInArrow(_linked(percent), "src binary, dst binary")
    linked = connected_components(links)

    return sketches.select("doc_id", "text_hash", "n_shingles", "set_print").join(
        linked.withColumnRenamed("vertex", "set_print"), "set_print", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "set_print")).alias("component"))


def near_duplicates(docs: DataFrame, percent: int = 75, block: int = 1000, block_shingles: int = 2_000_000) -> DataFrame:
    """Find each document's group of near duplicates.

    Input: `doc_id, text`; other columns are ignored. Two documents are linked if
    the sets of their five-word shingles (a shorter text is one shingle) have a
    Jaccard similarity of `percent` / 100 or more. Returns one row per input row:
    `doc_id, n_shingles, component_id, kept`, where `component_id` is the smallest
    doc_id reachable over links and `kept` marks the document that bears it.

    A null, empty or blank text has no shingles and is linked with nothing. Rows
    that repeat a doc_id are judged by their own texts. A null doc_id never names
    a component unless all its members lack one.
    """
    placed = _placed(docs, percent, block, block_shingles)
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest")).checkpoint()
    found = placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each_group(docs: DataFrame, percent: int = 75, block: int = 1000, block_shingles: int = 2_000_000) -> DataFrame:
    """The text that stays of each group of near duplicates: `doc_id, text_hash`, with the text's `xxhash64`.

    It is the one with the smallest doc_id; rows without an id, or with the same one,
    are told apart by their texts. A text without shingles is a group of its own.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    groups = _placed(docs, percent, block, block_shingles).groupBy("component", F.when(F.col("component").isNull(), row).alias("alone"))
    return groups.agg(F.min(row).alias("first")).select("first.doc_id", "first.text_hash")
