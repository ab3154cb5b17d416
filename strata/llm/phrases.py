"""Phrase mining: word pairs and triples that occur together far more often than their parts.

Counting goes by tiles. Words are ranked by frequency, so a pair of frequent words is a
cell in a table of ranks; the table is cut into square tiles, and a tile that gets many
pairs of a block of text is counted by direct addressing. The pairs of sparse tiles, and
those with words beyond the ranking, are sorted and counted as coordinates. Frequent
pairs are then ranked as words are, and a triple is a pair of a ranked pair and a word.

Nothing that grows with the vocabulary is sent to all tasks: the rankings have a fixed
length, and a bitmap of fixed size tells which words, then which pairs, can be frequent
enough. What it lets through by chance is dropped after the exact count.

Most pairs of a block are rare and there are very many, so they travel in packs: a row
holds all pairs of a block whose prints begin alike, and packs are added up as arrays.

Words and pairs travel as 64-bit prints; the language is part of a word's print.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.groups import spread, whole_groups
from strata.llm.words import LOWER, ODD, mix, prints, runs, slices, utf8

#: Bytes that end a piece of text; phrases never cross them.
BREAK = np.zeros(256, bool)
BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
IN_WORD = ~BREAK
IN_WORD[[9, 32]] = False
RANKED, TILE = 1 << 14, 1 << 9
#: The bitmap has 2 ** 25 places, named by the highest bits of a print.
SHIFT = 64 - 25
#: Bytes of text whose pairs, and whose words, are counted at once.
BLOCK, WORD_BLOCK = 4 << 20, 16 << 20
PARTS = 64
#: A pack holds the pairs of a block that share the highest 12 bits of their prints.
PACK_BITS = 12
PACKED = "pack int, left binary, right binary, n binary"


@dataclass
class Tokens:
    """Words of some rows: their prints, whether the next word follows in the same piece, their bytes and rows."""

    prints: np.ndarray
    followed: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def tokens(rows: pa.RecordBatch) -> Tokens:
    data, offsets = utf8(rows["text"])
    low = np.concatenate((LOWER[data], np.zeros(8, np.uint8)))
    starts, ends = runs(IN_WORD[data], offsets)
    row = np.searchsorted(offsets, starts, "right") - 1
    language = rows["language"].to_numpy().astype(np.uint64)
    followed = row[1:] == row[:-1]
    after = np.searchsorted(starts, np.flatnonzero(BREAK[data]))  # the word after each break
    followed[after[(after > 0) & (after < len(starts))] - 1] = False
    return Tokens(mix(prints(low, starts, ends) + language[row] * ODD), followed, low, starts, ends, row)


def pair_print(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(mix(left + ODD) * ODD + right)


def distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A position of each different print, in their order, and how often it occurs."""
    order, first = _grouped(names)
    return order[first], np.diff(first, append=len(names))


def _grouped(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal prints together, and where each different one begins in it."""
    order = np.argsort(names)
    begins = np.ones(len(names), bool)
    begins[1:] = names[order[1:]] != names[order[:-1]]
    return order, np.flatnonzero(begins)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different word of a block with its count; a row without a word counts all words of a language."""
    for batch in batches:
        for a, b in slices(batch["text"], WORD_BLOCK):
            rows = batch.slice(a, b - a)
            t = tokens(rows)
            at, n = distinct(t.prints)
            size = t.ends[at] - t.starts[at]
            letters = t.text[spread(t.starts[at], size)[1]]
            bounds = np.concatenate(([0], np.cumsum(size))).astype(np.int64)
            word = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).cast(pa.string())
            yield _columns(t.prints[at], rows["lang"].take(pa.array(t.rows[at])), word, n)
            langs = rows["lang"].dictionary_encode()
            total = np.bincount(langs.indices.to_numpy()[t.rows], minlength=len(langs.dictionary))
            yield _columns(np.zeros(len(total), np.uint64), langs.dictionary, pa.nulls(len(total), pa.string()), total)


def _columns(name: np.ndarray, lang: pa.Array, word: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(name.astype(np.int64)), lang, word, pa.array(n)], ["print", "lang", "word", "n"])


@dataclass
class Frequent:
    """A ranking of the most frequent prints, and a bitmap that holds all that are frequent enough."""

    ranking: np.ndarray
    bitmap: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.ranking)
        self.sorted = self.ranking[self.order]
        #: For the highest 16 bits of a print, where prints that begin so start in `sorted`.
        self.begins = np.searchsorted(self.sorted >> np.uint64(48), np.arange((1 << 16) + 1, dtype=np.uint64))
        self.longest = int(np.diff(self.begins).max())

    def may_hold(self, names: np.ndarray) -> np.ndarray:
        place = (names >> np.uint64(SHIFT)).astype(np.int64)
        return (self.bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    def ranks(self, names: np.ndarray) -> np.ndarray:
        """The rank of each print; -1 if it has none."""
        if not len(self.ranking):
            return np.full(len(names), -1)
        at = self.begins[(names >> np.uint64(48)).astype(np.int64)]
        rank = np.full(len(names), -1)
        for step in range(self.longest):
            near = np.minimum(at + step, len(self.sorted) - 1)
            found = np.flatnonzero(self.sorted[near] == names)
            rank[found] = self.order[near[found]]
        return rank


def frequent(counts: DataFrame, name: str, count: str, ranked: int) -> Frequent:
    """Rank the most frequent prints, and mark all of them in a bitmap: at most `ranked` numbers and 4 MB reach the driver."""
    top = counts.orderBy(F.desc(count), name).limit(ranked).select(name).toArrow()[name].to_numpy().astype(np.uint64)
    place = F.shiftrightunsigned(name, SHIFT) + 1
    marked = counts.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    bitmap = np.zeros(1 << 64 - SHIFT - 3, np.uint8)
    for bucket, bits in marked.collect():
        bitmap[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return Frequent(top, bitmap)


def count_pairs(left: np.ndarray, right: np.ndarray, lefts: Frequent, rights: Frequent, tile: int = TILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count equal pairs: dense tiles of the two rankings by direct addressing, all others by sorting."""
    a, b = lefts.ranks(left), rights.ranks(right)
    ranked = np.flatnonzero((a >= 0) & (b >= 0))
    a, b = a[ranked], b[ranked]
    wide = -(-max(len(rights.ranking), 1) // tile)
    of, cell = a // tile * wide + b // tile, a % tile * tile + b % tile
    held = np.bincount(of, minlength=1)
    found = []
    for k in np.flatnonzero(held > tile * tile // 16):
        count = np.bincount(cell[of == k])
        cells = np.flatnonzero(count)
        found.append((lefts.ranking[k // wide * tile + cells // tile], rights.ranking[k % wide * tile + cells % tile], count[cells]))
    sparse = np.ones(len(left), bool)
    sparse[ranked[held[of] > tile * tile // 16]] = False
    left, right = left[sparse], right[sparse]
    at, count = distinct(pair_print(left, right))
    return tuple(np.concatenate(x) for x in zip(*found, (left[at], right[at], count), strict=True))


def _count_phrases(words, pairs=None):
    """Count the pairs of frequent words in each block, or the triples of frequent pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], BLOCK):
                t = tokens(batch.slice(a, b - a))
                w, lefts = t.prints, words.value
                may = lefts.may_hold(w)
                usable = t.followed & may[1:] & may[:-1]
                left, right = w[:-1], w[1:]
                if pairs is not None:
                    lefts, name = pairs.value, pair_print(left, right)
                    usable &= lefts.may_hold(name)
                    usable, left, right = usable[:-1] & usable[1:], name[:-1], w[2:]
                left, right = left[usable], right[usable]
                del t, w, may, usable
                left, right, n = count_pairs(left, right, lefts, words.value)
                for k in range(0, len(n), 1 << 22):
                    yield packs(*(x[k:k + (1 << 22)] for x in (left, right, n)))
    return run


def packs(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Put counted pairs into packs by the highest bits of their prints."""
    pack = (pair_print(left, right) >> np.uint64(64 - PACK_BITS)).astype(np.uint16)
    order = np.argsort(pack, kind="stable")
    size = np.bincount(pack, minlength=1 << PACK_BITS)
    held = np.flatnonzero(size)
    bounds = np.concatenate(([0], np.cumsum(size[held])))

    def column(x: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer((bounds * x.itemsize).astype(np.int32)), pa.py_buffer(x[order])])

    return pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), column(left), column(right), column(n.astype(np.int32))], ["pack", "left", "right", "n"])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All numbers of a column of packs, one after another."""
    column = column.combine_chunks().cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]].view(kind)


def _add_up(least: int):
    """Add up the counts of each pair over sorted packs; keeps pairs that occur `least` times, with their prints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["pack"]):
            left, right = _unpacked(table["left"], np.uint64), _unpacked(table["right"], np.uint64)
            name = pair_print(left, right)
            order, first = _grouped(name)
            a = np.add.reduceat(_unpacked(table["n"], np.int32)[order], first, dtype=np.int64)
            often = np.flatnonzero(a >= least)
            at = order[first[often]]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (name[at], left[at], right[at], a[often])], ["name", "left", "right", "a"])
    return run


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of a * a / (left * right), rounded down; decimals hold the products of counts up to 10 ** 15."""
    return F.expr(f"cast({a} AS DECIMAL(15)) * cast({a} AS DECIMAL(15)) * 1000000BD div (cast({left} AS DECIMAL(15)) * cast({right} AS DECIMAL(15)))")


def phrases(docs: DataFrame, least: int = 10, most: int = 2000, ranked: int = RANKED) -> DataFrame:
    """Find the phrases of two or three words that are most typical of each language.

    Looks at `text` and `lang` (null: `und`). Words are separated by spaces and tabs, in
    lower case (A-Z only), and phrases stay within pieces between punctuation or line
    breaks. A phrase that occurs `a` times, `least` or more, is cut in two where
    `a * a / (l * r)` is smallest; `l` and `r` count its parts. A pair goes if a
    triple around it occurs half as often. Returns the best `most` phrases per language:
    `lang, rank, phrase, a, l, r, n, score`, with `n` words in the language.

    Null, empty and blank texts have no words, and repeated rows count each time.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).withColumn("language", F.xxhash64("lang"))
    counts = (texts.mapInArrow(_count_words, "print long, lang string, word string, n long").groupBy("print", "lang", "word").agg(F.sum("n").alias("n"))
              .where(F.col("word").isNull() | (F.col("n") >= least)).checkpoint())
    words, totals = counts.where("word IS NOT NULL"), counts.where("word IS NULL").select("lang", "n")
    shared = context.broadcast(frequent(words, "print", "n", ranked))

    def counted(run) -> DataFrame:
        found = texts.select("text", "language").mapInArrow(run, PACKED)
        return found.repartition("pack").sortWithinPartitions("pack").mapInArrow(_add_up(least), "name long, left long, right long, a long")

    first, second = words.toDF("left", "lang", "first", "l"), words.drop("lang").toDF("right", "second", "r")
    pairs = counted(_count_phrases(shared)).join(first, "left").join(second, "right").checkpoint()
    ranked_pairs = context.broadcast(frequent(pairs, "name", "a", ranked))
    later = pairs.select(F.col("left").alias("middle"), "right", F.col("name").alias("rest"), F.col("second").alias("third"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    triples = (counted(_count_phrases(shared, ranked_pairs)).select(F.col("left").alias("begin"), F.col("right").alias("end"), "a")
               .join(pairs.select(F.col("name").alias("begin"), F.col("right").alias("middle"), "lang", "first", "second", F.col("l").alias("l1"), F.col("a").alias("l2")), "begin")
               .join(later.withColumnRenamed("right", "end"), ["middle", "end"])).checkpoint()

    around = triples.select(F.explode(F.array("begin", "rest")).alias("name"), "a").groupBy("name").agg(F.max("a").alias("longer"))
    alone = pairs.join(around, "name", "left").where("longer IS NULL OR 100 * longer < 50 * a")
    cuts = triples.withColumns({"s1": _score("a", "l1", "r1"), "s2": _score("a", "l2", "r2")})
    early = F.col("s1") <= F.col("s2")
    found = alone.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", _score("a", "l", "r").alias("score")).unionByName(
        cuts.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", F.when(early, F.col("l1")).otherwise(F.col("l2")).alias("l"),
                    F.when(early, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("s1", "s2").alias("score")))
    found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):  # the best of each part first, so no task ranks a whole language
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        found = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
