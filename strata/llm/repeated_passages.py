"""Remove passages that occur more than once, byte by byte, with sorted strings.

A byte goes if a string of 400 bytes around it also starts somewhere else. Sorting
every string of a corpus would answer that, but almost all of them are alone, so:

1. Every string of 400 bytes has an *anchor*: the place of the smallest print
   among its runs of 200 bytes. Equal strings have equal anchors, so only strings
   whose anchor occurs twice can repeat. Neighbouring strings with one anchor form a
   *stretch*, of about 90 strings; each string lies in one stretch.
2. Stretches with equal bytes repeat whole. One copy of each kind is enough for the rest.
3. Where an anchor has different stretches, each string in them is named by doubling: a
   name for its first 8 bytes, then for 16, 32, … from pairs of names, up to 400. One
   sort of all names then brings equal strings together. Names are 64-bit prints, so the
   sorts between the doublings, which ranks would need, fall away.

No step compares the members of a group in pairs, so the work grows with the number of
strings, however many different stretches share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from strata.llm.groups import by_group, spread
from strata.llm.words import ODD, mix, utf8
from strata.session import new_work_path

LENGTH, RUN = 400, 200
REACH = LENGTH - RUN  # how far after its start a string can have its anchor
CHUNK = 1 << 16
PLACE = np.uint64((1 << 17) - 1)


def names(text: np.ndarray, width: int) -> np.ndarray:
    """A print of each string of `width` bytes, by doubling; `text` has 8 spare bytes at its end."""
    name = mix(np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)) + ODD)
    done = 8
    while done < width:
        step = min(done, width - done)
        name = name[:-step] * np.uint64(pow(int(ODD), done + 1, 1 << 64)) + name[step:]
        done += step
    return name


def smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbours: out[i] is that of x[i:i + width]."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of strings that lie within one text: first start, number of strings, prints of the anchor and of all bytes."""
    spare = np.concatenate((data, np.zeros(LENGTH + 8, np.uint8)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for x in range(0, len(data), CHUNK):
        n = min(CHUNK, len(data) - x)
        run = names(spare[x:x + n + LENGTH + 7], RUN)
        # the first of equal prints counts, so the place fills the lowest bits
        anchor = (smallest(run[:n + REACH] & ~PLACE | np.arange(n + REACH, dtype=np.uint64), REACH + 1) & PLACE).astype(np.int64)
        text_end = np.repeat(offsets[1:], np.diff(np.clip(offsets, x, x + n)))
        anchor[np.arange(x + LENGTH, x + LENGTH + n) > text_end] = -1
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        size = np.diff(np.append(first, n))
        first, size = first[anchor[first] >= 0], size[anchor[first] >= 0]
        # three runs cover a stretch: it has at most REACH + 1 strings
        around = mix(run[first] * ODD + run[first + RUN]) * ODD + run[first + size - 1 + RUN]
        found.append((first + x, size, run[anchor[first]], mix(around + size.astype(np.uint64))))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stretch with its anchor, a print of its bytes, its text and its place."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        first, size, anchor, around = stretches(data, offsets)
        row = np.searchsorted(offsets, first, "right") - 1
        for k in range(0, len(first), 100_000):
            part = slice(k, k + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[part].view(np.int64)), pa.array(around[part].view(np.int64)), batch["text_key"].take(pa.array(row[part])),
                 pa.array((first[part] - offsets[row[part]]).astype(np.int32)), pa.array(size[part].astype(np.int32))],
                ["anchor", "around", "text_key", "first", "size"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bytes, compressed."""
    pack = zstandard.ZstdCompressor(1).compress
    for batch in batches:
        texts = pa.array([pack(t.as_buffer()) for t in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], texts], ["doc_id", "text_key", "packed"])


def _strings(block: int):
    """Name each string of the stretches that a text is the holder of, about `block` bytes at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, keys, firsts, held = [], [], [], 0
        for batch in batches:
            for key, packed, wanted in zip(batch["text_key"].to_pylist(), batch["packed"], batch["wanted"], strict=True):
                text = zstandard.ZstdDecompressor().decompress(packed.as_buffer())
                for first, size in zip(wanted.values.field("first").to_pylist(), wanted.values.field("size").to_pylist(), strict=True):
                    pieces.append(text[first:first + size - 1 + LENGTH])
                    keys.append(key)
                    firsts.append(first)
                    held += len(pieces[-1])
                    if held >= block:
                        yield _named(pieces, keys, firsts)
                        pieces, keys, firsts, held = [], [], [], 0
        if pieces:
            yield _named(pieces, keys, firsts)
    return run


def _named(pieces: list[bytes], keys: list[int], firsts: list[int]) -> pa.RecordBatch:
    length = np.array([len(p) for p in pieces])
    piece, at = spread(np.cumsum(length) - length, length - LENGTH + 1)
    name = mix(names(np.frombuffer(b"".join([*pieces, bytes(8)]), np.uint8), LENGTH)[at])
    start = spread(np.array(firsts), length - LENGTH + 1)[1]
    return pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(np.array(keys)[piece]), pa.array(start.astype(np.int32))], ["name", "text_key", "start"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of strings sorted by name, those whose name a neighbour has too; holds one batch, however many are equal."""
    kept, known = None, False  # the last row, and whether the row before it has its name
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
        name = table["name"].to_numpy()
        same = name[1:] == name[:-1]
        before = np.append(known, same)
        yield from table.slice(0, len(same)).filter(pa.array(before[:-1] | same)).select(["text_key", "start"]).to_batches()
        kept, known = table.slice(len(same)).to_batches()[0], bool(before[-1])
    if known:
        yield kept.select(["text_key", "start"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes covered by strings that are sorted by text and start."""
    for batch in batches:
        key, start = batch["text_key"].to_numpy(), batch["start"].to_numpy()
        new = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(start) > LENGTH))[:len(key)])
        last = np.append(new[1:], len(key))[:len(new)] - 1
        yield pa.RecordBatch.from_arrays([pa.array(key[new]), pa.array(start[new]), pa.array(start[last] + np.int32(LENGTH))], ["text_key", "from", "to"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in (part.slice(k, 500) for part in batches for k in range(0, part.num_rows, 500)):
        sizes, removed, kept = [], [], []
        for r in range(batch.num_rows):
            text, found = unpack(batch["packed"][r].as_buffer()), batch["found"][r]
            sizes.append(len(text))
            spans: list[dict[str, int]] = []
            if found.is_valid:
                values = found.values
                order = np.argsort(values.field("from").to_numpy(), kind="stable")
                for a, b in zip(values.field("from").to_numpy()[order].tolist(), values.field("to").to_numpy()[order].tolist(), strict=True):
                    if spans and a <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], b)
                    else:
                        spans.append({"start": a, "end": b})
            edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(spans)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Remove every byte that lies in a string of 400 bytes which also starts elsewhere, in the same text or another.

    Input: `doc_id, text`; other columns are ignored. Returns one row per input row:
    `doc_id, n_bytes, removed` (an array of `start, end` in bytes, the end excluded,
    in order and never touching) and `kept`, the remaining bytes. All copies of a
    passage go, the first one too, and strings are judged on the input. A null text is
    empty. Rows that repeat a text of 400 bytes or more lose all of it. Strings are
    named in blocks of about `block` bytes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    id_field, path = docs.schema["doc_id"], new_work_path(spark, "stretches")
    schema = "anchor long, around long, text_key long, first int, size int"
    keyed.select("text", "text_key").mapInArrow(_stretch_rows, schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)

    # most anchors occur once: only the others go on
    again = found.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    path = new_work_path(spark, "stretches")
    found.join(again, "anchor").write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    kinds = found.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "first", "size")).alias("one"))
    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = kinds.join(mixed, "anchor").groupBy(F.col("one.text_key").alias("text_key")).agg(F.collect_list(F.struct("one.first", "one.size")).alias("wanted"))
    holders = keyed.groupBy("text_key").agg(F.min("doc_id").alias("holder"))

    # texts are packed for the shuffle, which both joins share
    packed = keyed.mapInArrow(_pack, StructType().add(id_field).add("text_key", "long", False).add("packed", "binary"))
    # not an equality of the two ids, which would become a join key and shuffle the texts once more
    is_holder = F.xxhash64("doc_id").bitwiseXOR(F.xxhash64("holder")) == 0
    strings = packed.join(wanted.join(holders, "text_key"), "text_key").where(is_holder).select(
        "text_key", "packed", "wanted").mapInArrow(_strings(block), "name long, text_key long, start int")
    repeated = strings.repartition("name").sortWithinPartitions("name").mapInArrow(_repeated, "text_key long, start int")
    some = by_group(repeated, "text_key", order="start").mapInArrow(_joined, "text_key long, `from` int, `to` int")

    # the third key gives the join a shuffle of its own, so that Spark can split stretches that are very frequent
    both = F.col("anchor").bitwiseXOR(F.col("around")).alias("both")
    whole = found.select("*", both).join(kinds.where("n > 1").select("anchor", "around", both), ["anchor", "around", "both"]).select(
        "text_key", F.col("first").alias("from"), (F.col("first") + F.col("size") + (LENGTH - 1)).alias("to"))
    spans = whole.unionByName(some).groupBy("text_key").agg(F.collect_set(F.struct("from", "to")).alias("found"))
    out = StructType().add(id_field).add("n_bytes", LongType()).add(
        "removed", ArrayType(StructType().add("start", LongType()).add("end", LongType()))).add("kept", BinaryType())
    return packed.join(spans, "text_key", "left").select("doc_id", "packed", "found").mapInArrow(_remove, out)
