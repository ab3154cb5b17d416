"""Find benchmark items inside documents: a containment join with a rarity prefix.

An item is cut into windows of 13 consecutive words (a shorter item is one
window), and a document contains a window only if it holds all its words. So one
word is enough to look for a window: its rarest one in the whole corpus. Where a
document has that word, the word's offset says where the window would have to
start, and the length says whether it fits; only then are all words compared.

Windows are made and stored by Spark from the different item texts. An index of
them, without any text, is broadcast in parts of bounded size: a larger benchmark
costs more passes over the words of a document, not more memory. Windows that lie
in the same texts share a `holder`; documents are marked with holders, and item
ids are joined to those at the end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from strata.llm.carry import packed, unpacked
from strata.llm.groups import spread
from strata.llm.words import ALPHANUMERIC, ODD, Words, mix, slices, words

WINDOW = 13
#: Words are counted in this many bins. A rare word can share its bin with a common one; then the window is looked up by another word.
BIN_BITS = 14


class Lookup:
    """Positions of 64-bit prints in a sorted table, with a bitmap that turns most misses away."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.seen = np.zeros(1 << 22, bool)
        self.seen[table >> np.uint64(42)] = True

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of `prints` are in the table, and where."""
        maybe = np.flatnonzero(self.seen[prints >> np.uint64(42)])
        if not len(maybe):
            return maybe, maybe
        at = np.minimum(np.searchsorted(self.table, prints[maybe]), len(self.table) - 1)
        hit = self.table[at] == prints[maybe]
        return maybe[hit], at[hit]


def window_prints(w: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A print of the words of each window."""
    out = lengths.astype(np.uint64)
    for k in range(WINDOW):
        use = k < lengths
        out += np.where(use, w[np.where(use, starts + k, 0)], np.uint64(0)) * np.uint64(pow(int(ODD), k + 1, 1 << 64))
    return mix(out)


@dataclass
class Index:
    """Different windows, sorted by the word they are looked up by (CSR)."""

    keys: np.ndarray
    first: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    print: np.ndarray
    holder: np.ndarray


def read_index(windows: DataFrame) -> Index:
    """Gather an index of windows; `windows` has a bounded number of rows, and no text."""
    table = windows.toArrow()
    found = {name: table[name].to_numpy() for name in table.column_names}
    order = np.argsort(found["key"].view(np.uint64), kind="stable")
    keys, first = np.unique(found["key"].view(np.uint64)[order], return_index=True)
    return Index(keys, np.append(first, len(order)), found["offset"][order], found["length"][order],
                 found["print"].view(np.uint64)[order], found["holder"][order])


def occurrences(found: Words, index: Index, lookup: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that occur: their row, first word and place in the index."""
    position, key = lookup.find(found.prints)
    count = index.first[key + 1] - index.first[key]
    cuts = [0, *np.flatnonzero(np.diff(np.cumsum(count) // 500_000)) + 1, len(count)]  # bounded work where a word is common
    parts = [_verified(found, index, position[a:b], index.first[key[a:b]], count[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _verified(found: Words, index: Index, position: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows among `count` candidates from `first` at each position whose words are all there."""
    owner, window = spread(first, count)
    row = np.searchsorted(found.rows, position, "right")[owner] - 1
    start = position[owner] - index.offset[window]
    fits = (start >= found.rows[row]) & (start + index.length[window] <= found.rows[row + 1])
    row, start, window = row[fits], start[fits], window[fits]
    same = window_prints(found.prints, start, index.length[window]) == index.print[window] if len(start) else fits[:0]
    return row[same], start[same], window[same]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words of the documents fall into each bin."""
    total = np.zeros(1 << BIN_BITS, np.int64)
    for batch in batches:
        for a, b in slices(batch.column(0)):
            total += np.bincount(_bins(words(batch.column(0).slice(a, b - a), ALPHANUMERIC).prints), minlength=len(total))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bin", "n"])


def _bins(prints: np.ndarray) -> np.ndarray:
    return (prints >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def _cut(frequency):
    """Cut each text into its different windows, each with its rarest word as `key` and that word's `offset`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                found = words(batch["text"].slice(a, b - a), ALPHANUMERIC)
                n = np.diff(found.rows)
                row, start = spread(found.rows[:-1], np.where(n > 0, np.maximum(n - WINDOW + 1, 1), 0))
                length = np.minimum(n[row], WINDOW)
                name = window_prints(found.prints, start, length) if len(start) else np.zeros(0, np.uint64)
                order = np.lexsort((name, row))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(row[order]) != 0) | (name[order][1:] != name[order][:-1])
                one = order[new]
                row, start, length, name = row[one], start[one], length[one], name[one]
                count = frequency.value[_bins(found.prints)]
                least, offset = count[start], np.zeros(len(start), np.int8)
                for k in range(1, WINDOW):
                    other = count[start + np.minimum(k, length - 1)]
                    offset[other < least] = k
                    least = np.minimum(least, other)
                yield pa.RecordBatch.from_pydict({
                    "holder": batch["text_hash"].slice(a, b - a).take(pa.array(row)), "print": pa.array(name.view(np.int64)),
                    "key": pa.array(found.prints[start + offset].view(np.int64)), "offset": pa.array(offset), "length": pa.array(length.astype(np.int8))})
    return run


def _scan(part, last: bool, with_text: bool):
    """Mark the words of each document that lie in windows of this part of the benchmark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = part.value
        lookup = Lookup(index.keys)
        for batch in batches:
            for a, b in slices(batch["text"]):
                rows = batch.slice(a, b - a)
                found = words(rows["text"], ALPHANUMERIC)
                row, start, window = occurrences(found, index, lookup) if len(index.keys) else (np.zeros(0, np.int64),) * 3
                hit = np.zeros(len(found.prints) + 1, np.int64)
                np.add.at(hit, start, 1)
                np.add.at(hit, start + index.length[window], -1)
                hit = np.cumsum(hit[:-1]) > 0
                pairs = np.unique(np.stack([row, index.holder[window]], 1), axis=0)
                holders = pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], np.arange(b - a + 1)), pa.int32()), pa.array(pairs[:, 1]))
                before = rows["hits"]
                hits, n_hit = [], np.zeros(b - a, np.int64)
                touched = np.zeros(b - a, bool)
                touched[row] = True
                for r in range(b - a):
                    old = before[r].as_py()
                    if touched[r] or old is not None:
                        mine = hit[found.rows[r]:found.rows[r + 1]]
                        if old is not None:
                            mine = mine | np.unpackbits(np.frombuffer(old, np.uint8), count=len(mine)).astype(bool)
                        n_hit[r] = mine.sum()
                        old = np.packbits(mine).tobytes()
                    hits.append(old)
                columns = {"row": rows["row"], "n_words": pa.array(np.diff(found.rows)), "n_hit": pa.array(n_hit),
                           "new_holders": holders, "holders": rows["holders"]}
                if with_text or not last:
                    columns["text"] = rows["text"]
                if not last:
                    columns["hits"] = pa.array(hits, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
    return run


def item_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Store the windows of every different item text: `print, key, offset, length`, and the text's hash as `holder`."""
    frequency = np.zeros(1 << BIN_BITS, np.int64)
    for k, n in docs.select("text").mapInArrow(_count, "bin long, n long").groupBy("bin").agg(F.sum("n")).collect():  # a row per bin at most
        frequency[k] = n
    texts = benchmark.select("text").where("text IS NOT NULL").distinct().select(F.xxhash64("text").alias("text_hash"), "text")
    cut = _cut(docs.sparkSession.sparkContext.broadcast(frequency))
    return texts.mapInArrow(cut, "holder long, print long, key long, offset byte, length byte").checkpoint()


def _marked(docs: DataFrame, windows: DataFrame, keep: Sequence[str], part_windows: int) -> DataFrame:
    """Compare all documents with different windows: `row, n_words, n_hit, holders`, and `text` if it is kept."""
    context = docs.sparkSession.sparkContext
    parts = 1 + windows.count() // part_windows
    out = packed(docs, keep).withColumns({"hits": F.lit(None).cast("binary"), "holders": F.array().cast("array<long>")})
    row, with_text = out.schema["row"].dataType, "text" in keep
    for k in range(parts):
        index = context.broadcast(read_index(windows.where(F.pmod("print", F.lit(parts)) == k)))
        last = k == parts - 1
        schema = StructType().add("row", row).add("n_words", "long").add("n_hit", "long").add("new_holders", ArrayType(LongType())).add("holders", ArrayType(LongType()))
        if with_text or not last:
            schema = schema.add("text", "string")
        out = out.mapInArrow(_scan(index, last, with_text), schema if last else schema.add("hits", "binary"))
        out = out.withColumn("holders", F.array_union("holders", "new_holders")).drop("new_holders")
    return out


def _different(windows: DataFrame) -> DataFrame:
    """One row per different window; those that lie in the same texts get the same `holder`."""
    same = (F.min(c).alias(c) for c in ("key", "offset", "length"))
    return windows.groupBy("print").agg(*same, F.bit_xor("holder").alias("holder")).checkpoint()


def benchmark_words(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",), part_windows: int = 1 << 20) -> DataFrame:
    """Say how much of each document is benchmark text: `benchmark_hits` without the items."""
    found = _marked(docs, _different(item_windows(docs, benchmark)), keep, part_windows)
    return unpacked(found, keep, F.col("n_words"), F.col("n_hit"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",), part_windows: int = 1 << 20) -> DataFrame:
    """Say how much of each document is benchmark text, and from which items.

    Looks at the documents' `text` and at benchmark items `item_id, text`. Words are
    runs of digits, letters and anything beyond ASCII, in lower case. Returns one row
    per input row: the columns `keep`, then `n_words`, `n_hit` (words inside an
    occurring window) and `items` (different ids of the items with such windows, in
    no order).

    A null or empty text has no words and no hits; an item without words is never
    found. An item without an id marks words but is not listed. About `part_windows`
    windows are broadcast at once.
    """
    windows = item_windows(docs, benchmark)
    different = _different(windows)
    found = _marked(docs, different, keep, part_windows).checkpoint()
    ids = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.xxhash64("text").alias("text_hash"), "item_id")
    one_each = different.groupBy("holder").agg(F.min("print").alias("print"))
    texts = one_each.join(windows.select("print", F.col("holder").alias("text_hash")), "print").select("holder", "text_hash")
    # Documents with the same holders have the same items, so those are listed once per set of holders.
    sets = found.where(F.size("holders") > 0).select("holders").distinct()
    listed = (sets.select("holders", F.explode("holders").alias("holder")).join(texts, "holder").select("holders", "text_hash").distinct()
              .join(ids, "text_hash").groupBy("holders").agg(F.collect_set("item_id").alias("items")))
    none = F.array().cast(listed.schema["items"].dataType)
    hit = found.where(F.size("holders") > 0).join(listed, "holders", "left").withColumn("items", F.coalesce("items", none))
    out = hit.unionByName(found.where(F.size("holders") == 0).withColumn("items", none))
    return unpacked(out, keep, F.col("n_words"), F.col("n_hit"), F.col("items"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether at least one word in twenty lies in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
