"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts up to three bytes long, counted on a
bounded sample of labelled texts and then frozen. A byte's probability comes from
the longest context that has seen it; each longer context that has not costs its
escape probability. The sum of the logarithms is the exact length of the code
that the language's model would need for a text, and the language with the
shortest code wins.

Because the counts are frozen, the code length of every byte after every known
context is computed once, into one table for all languages. Scoring a text then
takes two table reads per byte.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from strata.llm.carry import packed, unpacked
from strata.llm.groups import by_group, whole_groups
from strata.llm.words import slices, utf8

ORDER = 3
#: Bits of a byte that no context has seen: all 256 bytes are equally likely.
UNIFORM = 8.0
UNKNOWN = "und"
#: Bytes of text whose runs are counted at once.
PIECE = 1 << 20
#: Parts of a language in which its texts are ranked side by side.
PARTS = 64


@dataclass
class ByteModel:
    """Frozen counts: for each language, how often each byte run of one to four bytes occurred."""

    languages: list[str]
    runs: np.ndarray  # length << 32 | bytes
    counts: np.ndarray  # one column per language


_expanded: dict[bytes, tuple[np.ndarray, np.ndarray, np.ndarray, int]] = {}


def _tables(key: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Code lengths for a packed model, see `_expand`; a worker holds those of one model at a time."""
    if key not in _expanded:
        _expanded.clear()
        _expanded[key] = _expand(pickle.loads(zlib.decompress(key)))
    return _expanded[key]


def _expand(model: ByteModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Turn counts into tables: each byte's symbol, the node that two or three symbols lead to, and node code lengths.

    Bytes that the sample lacks share symbol 0. Node numbers follow context length, so a
    node's shorter context is always filled in before it. The cost table has a row per
    node and symbol and a column per language.
    """
    length, run = model.runs >> np.uint64(32), model.runs & np.uint64(0xFFFFFFFF)
    symbol = np.zeros(256, np.int64)
    known = run[length == 1].astype(np.int64)
    symbol[known] = np.arange(1, len(known) + 1)
    size = len(known) + 1
    parts = np.stack([symbol[(run >> np.uint64(8 * k) & np.uint64(255)).astype(np.int64)] for k in range(4)], 1)  # newest first
    width = len(model.languages)
    cost = np.full((1, size, width), UNIFORM, np.float32)
    node = np.zeros(1, np.int64)  # context code -> node, for contexts of the length at hand
    for order in range(ORDER + 1):
        mine = length == order + 1
        code = np.zeros(mine.sum(), np.int64)
        for k in range(order, 0, -1):
            code = code * size + parts[mine, k]
        seen, row = np.unique(code, return_inverse=True)
        shorter = node[seen % size ** (order - 1)] if order else np.zeros(len(seen), np.int64)
        new = np.empty((len(seen), size, width), np.float32)
        bounds = np.searchsorted(np.sort(row), np.arange(0, len(seen) + 500, 500))
        order_of_rows = np.argsort(row, kind="stable")
        for k, begin in enumerate(range(0, len(seen), 500)):  # a few contexts at a time, to keep the work in memory small
            some = order_of_rows[bounds[k]:bounds[k + 1]]
            counts = np.zeros((min(500, len(seen) - begin), size, width))
            counts[row[some] - begin, parts[mine, 0][some]] = model.counts[mine][some]
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                found = -np.log2(counts / (total + kinds))
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            new[begin:begin + len(counts)] = np.where(counts > 0, found, escape + cost[shorter[begin:begin + len(counts)]])
        longer = node[np.arange(size ** order) % size ** (order - 1)] if order else np.zeros(1, np.int64)
        longer = longer.copy()
        longer[seen] = len(cost) + np.arange(len(seen))
        node, cost = longer, np.concatenate([cost, new])
    return symbol, node, cost.reshape(-1, width), size


def code_lengths(texts: pa.Array, packed: bytes) -> np.ndarray:
    """Bits that each language's model needs for each text: one row per text."""
    symbol, node, cost, size = _tables(packed)
    data, offsets = utf8(texts)
    s = np.concatenate((np.zeros(ORDER, np.int64), symbol[data]))
    code = (s[:-3] * size + s[1:-2]) * size + s[2:-1]
    for k in range(ORDER):  # a text begins without a context
        begins = offsets[:-1] + k
        begins = begins[begins < offsets[1:]]
        code[begins] = 0 if k == 0 else s[begins + 2] if k == 1 else s[begins + 1] * size + s[begins + 2]
    bits = np.zeros((len(texts), cost.shape[1]))
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        bits[full] = np.add.reduceat(cost[node[code] * size + s[ORDER:]], offsets[full], axis=0, dtype=np.float64)
    return bits


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fixed quarter that models are tested on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _runs_in(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The different byte runs of one to four bytes in some texts, and their counts; long texts are counted in pieces."""
    runs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    column = texts.combine_chunks()
    for a, b in slices(column, PIECE):
        data, offsets = utf8(column.slice(a, b - a))
        for begin in range(0, max(len(data), 1), PIECE):
            code = piece = data[begin:begin + PIECE + ORDER].astype(np.uint64)
            left = np.repeat(offsets[1:], np.diff(offsets))[begin:begin + PIECE] - np.arange(begin, min(begin + PIECE, len(data)))
            new = []
            for n in range(1, ORDER + 2):
                new.append(code[:PIECE][left[:len(code)] >= n] | np.uint64(n << 32))
                code = (code[:-1] << np.uint64(8)) | piece[n:] if len(code) else code
            found, times = np.unique(np.concatenate(new), return_counts=True)
            runs, where = np.unique(np.concatenate((runs, found)), return_inverse=True)
            counts = np.bincount(where, np.concatenate((counts, times)), len(runs)).astype(np.int64)
    return runs, counts


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each language's byte runs with their counts; the texts of a language follow one another."""
    for table, bounds in whole_groups(batches, ["lang"]):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            runs, counts = _runs_in(table["text"].slice(a, b - a))
            lang = pa.array([table["lang"][a].as_py()]).take(pa.array(np.zeros(len(runs), np.int64)))
            yield pa.RecordBatch.from_arrays([lang, pa.array(runs.astype(np.int64)), pa.array(counts)], ["lang", "run", "n"])


def sample(labelled: DataFrame, texts_per_language: int, bytes_per_language: int) -> DataFrame:
    """Different texts of each language, `text, lang`, in the order of their hashes until either bound is reached.

    Repeated texts count once. The text that reaches the byte bound is still taken
    whole, so every language has at least one.
    """
    usable = labelled.select("text", "lang", F.xxhash64("text").alias("name")).where((F.octet_length("text") > 0) & F.col("lang").isNotNull())
    different = usable.groupBy("lang", "name").agg(F.min(F.octet_length("text")).alias("size"))
    # first in parts, so that a language with most of the texts is ranked by many tasks
    part = different.withColumn("part", F.pmod("name", F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        in_order = Window.partitionBy(*group).orderBy("name")
        part = part.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= texts_per_language)
    before = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    drawn = part.withColumn("before", before).where(F.col("before") < bytes_per_language).select("lang", "name")
    return usable.join(F.broadcast(drawn), ["lang", "name"], "left_semi").dropDuplicates(["lang", "name"]).select("text", "lang")


def learn(labelled: DataFrame, texts_per_language: int = 400, bytes_per_language: int = 8_000_000) -> bytes:
    """Count byte runs on a bounded sample of `text, lang` rows and pack the frozen model.

    Every language with a text is learned, from at most `texts_per_language` different
    texts of any length; no more are taken once they hold `bytes_per_language` bytes.
    These two bounds limit the model's size. Rows without a text or a language are not used.
    """
    drawn = by_group(sample(labelled, texts_per_language, bytes_per_language), "lang", order="lang")
    counted = drawn.mapInArrow(_count_runs, "lang string, run long, n long").checkpoint()
    languages = sorted(x[0] for x in counted.select("lang").distinct().collect())  # a row per language
    runs = counted.groupBy("run").pivot("lang", languages or [UNKNOWN]).agg(F.sum("n")).fillna(0).orderBy("run").toPandas()
    counts = runs.drop(columns="run")
    model = ByteModel(languages, runs["run"].to_numpy(np.uint64), counts.to_numpy(np.float64))
    return zlib.compress(pickle.dumps(model), 1)


def _predict(model, languages: list[str], with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], 1 << 20):
                rows = batch.slice(a, b - a)
                length = np.diff(utf8(rows["text"])[1])
                bits = code_lengths(rows["text"], model.value)
                best = bits.argmin(1)
                least = bits[np.arange(len(bits)), best]
                score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                carried = {"row": rows["row"], "text": rows["text"]} if with_text else {"row": rows["row"]}
                yield pa.RecordBatch.from_pydict(carried | {
                    "best": pa.array([languages[k] for k in best], pa.string()), "score": pa.array(score),
                    "bits_per_byte": pa.array(least / np.maximum(length, 1)), "letters": rows["letters"]})
    return run


def identify(docs: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Name the language of each text with a model from `learn`.

    Returns one row per input row: the columns `keep`, then `lang_pred, score,
    bits_per_byte`. Only `text` is looked at. `score` is the probability of the
    language given the text if all learned ones are equally likely; `bits_per_byte`
    is the code length, and 8 or more means that no learned language describes the
    text better than its raw bytes. A text that is null or has no letter is `und`,
    with a score and a length of 0; so is every text if nothing was learned.
    """
    languages = pickle.loads(zlib.decompress(model)).languages
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not languages:
        return unpacked(packed(docs, keep), keep, F.lit(UNKNOWN).alias("lang_pred"), *(F.lit(0.0).alias(c) for c in ("score", "bits_per_byte")))
    named = packed(docs, keep).withColumn("letters", letters)
    with_text = "text" in keep
    schema = StructType([f for f in named.schema if f.name == "row" or f.name == "text" and with_text])
    for name, kind in (("best", StringType()), ("score", DoubleType()), ("bits_per_byte", DoubleType()), ("letters", BooleanType())):
        schema = schema.add(name, kind)
    found = named.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model), languages, with_text), schema)
    return unpacked(found, keep, F.when(F.col("letters"), F.col("best")).otherwise(UNKNOWN).alias("lang_pred"),
                    *(F.when(F.col("letters"), F.col(c)).otherwise(0.0).alias(c) for c in ("score", "bits_per_byte")))
