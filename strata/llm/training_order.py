"""Store a tokenised corpus in its training order, in flat files of fixed-length sequences.

The ids of all documents, each followed by a separator, are cut into sequences of equal
length. The order is a keyed permutation: sequence number i goes to slot P(i), where P is
a Feistel network over the smallest even number of bits that holds all numbers, and a
result beyond the last sequence is sent through the network again until it fits. So the
order is random, needs no table and no sort of random numbers, and can be computed for
any single sequence from the key.

Each shard holds a range of slots in order, and slot s lies in shard s // per_shard at
byte (s % per_shard) * stride. A reader can therefore go on anywhere, or fetch a single
sequence. The stride is one word longer than a sequence, since each ends with a zero word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.pieces import encode_texts, parse_ranks
from strata.llm.words import mix, slices
from strata.session import new_work_path

LAST_WORD = "\0\0"


def slots(numbers: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """Where each number below `total` goes: a keyed permutation of 0 to total - 1."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * 64 + r + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def _sequences(length: int, rank_file, separator: int):
    """Encode the texts of a partition and cut their ids into numbered, packed sequences; the last one is filled up with separators."""
    size = 2 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rest, partition, pack = 0, b"", None, zstandard.ZstdCompressor(1).compress

        def rows(stream: bytes) -> pa.RecordBatch:
            n = len(stream) // size
            return pa.RecordBatch.from_arrays([pa.array([partition] * n, pa.int32()), pa.array(range(number, number + n), pa.int64()),
                                               pa.array([pack(stream[k:k + size]) for k in range(0, len(stream), size)], pa.binary())], ["partition", "number", "ids"])

        for batch in batches:
            for a, b in slices(batch["text"]):
                partition = batch["partition"][0].as_py()
                ids, bounds = encode_texts(batch["text"].slice(a, b - a), rank_file.value)
                stream = rest + np.insert(ids, bounds[1:], separator).astype("<u2").tobytes()
                whole = len(stream) // size * size
                yield rows(stream[:whole])
                number, rest = number + whole // size, stream[whole:]
        if rest:
            yield rows(rest + np.full((size - len(rest)) // 2, separator, "<u2").tobytes())
    return run


def _placed(first: dict[int, int], total: int, key: int):
    """Give each sequence its slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = np.array([first[p] for p in batch["partition"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(slots(before + batch["number"].to_numpy(), total, key)), batch["ids"]], ["slot", "ids"])
    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            rows = batch.slice(k, 1000)
            yield pa.RecordBatch.from_arrays([rows["shard"], rows["slot"], pa.array([unpack(x.as_py()) for x in rows["ids"]], pa.binary())], ["shard", "slot", "ids"])


def write_training_order(docs: DataFrame, rank_file: bytes, path: str, key: int = 1, length: int = 2048, per_shard: int = 8192) -> int:
    """Encode every text and write the sequences in training order to `path`; returns their number.

    Looks at `text`; a null or empty one is a separator alone. Shard s holds the slots from
    s * per_shard on and lies in the folder `shard=s`, as a single file. The separator is the
    first id that the rank file leaves free; it also fills the last sequence of each input
    partition. The texts are encoded once, into a table in the shared folder, because slots
    depend on how many sequences there are.
    """
    spark = docs.sparkSession
    separator = max(parse_ranks(rank_file).values()) + 1
    if separator >= 1 << 16:
        raise ValueError("records hold 16-bit ids, and this tokenizer has more tokens")
    store = new_work_path(spark, "sequences")
    schema = "partition int, number long, ids binary"
    (docs.select("text", F.spark_partition_id().alias("partition")).mapInArrow(_sequences(length, spark.sparkContext.broadcast(rank_file), separator), schema)
     .write.parquet(store))
    sequences = spark.read.schema(schema).parquet(store)
    first, total = {}, 0
    for p, n in sorted(sequences.groupBy("partition").count().collect()):  # a row per input partition
        first[p], total = total, total + n
    placed = sequences.mapInArrow(_placed(first, total, key), "slot long, ids binary").withColumn("shard", F.floor(F.col("slot") / per_shard))
    shards = max(1, -(-total // per_shard))
    dealt = placed.select("shard", "slot", "ids").repartitionByRange(shards, "shard").mapInArrow(_unpacked, "shard long, slot long, ids binary")
    (dealt.sortWithinPartitions("shard", "slot").select("shard", F.col("ids").cast("string"))  # sorted last, as the writer keeps that order
     .write.partitionBy("shard").option("encoding", "ISO-8859-1").option("lineSep", LAST_WORD).text(path))
    return total


def _read(length: int, start: int):
    """Cut the files of shards into sequences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = 2 * length + len(LAST_WORD)
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"], strict=True):
                view = memoryview(content.as_buffer())
                for k in range(start, len(view) // stride, 1000):
                    some = range(k, min(k + 1000, len(view) // stride))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard] * len(some), pa.int64()), pa.array(list(some), pa.int64()),
                         pa.array([bytes(view[r * stride:r * stride + 2 * length]) for r in some], pa.binary())], ["shard", "record", "ids"])
    return run


def read_training_order(spark: SparkSession, path: str, length: int = 2048, start: int = 0) -> DataFrame:
    """Read the sequences of every shard from record `start` on: `shard, record, ids` (little-endian 16-bit integers)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    named = files.select(F.regexp_extract("path", r"/shard=(\d+)/", 1).cast("long").alias("shard"), "content")
    return named.mapInArrow(_read(length, start), StructType().add("shard", "long").add("record", "long").add("ids", "binary"))
