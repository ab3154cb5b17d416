"""Byte-level BPE over a corpus: every distinct piece of text is encoded once, not once per occurrence.

A tokenizer first splits text into pieces (a word with the space before it, a
number, …) and encodes each alone, and a corpus repeats its pieces over and over.

1. Each task splits its texts into blocks of bounded size and numbers the
   distinct pieces of a block, the most frequent first.
2. The distinct pieces are dealt out by a print of their bytes, so each one meets
   its copies from all blocks in one task and is encoded there once.
3. The ids travel back to their block, where the texts' positions, kept as runs
   of piece numbers, put them together.

Pieces and numbers are packed and compressed, many to a row, so the shuffles
carry less than the texts themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import spread
from strata.llm.pieces import encoder, parse_ranks, piece_starts
from strata.llm.words import prints, slices

BLOCK_BYTES = 12 << 20
LAST = 1 << 30


def pack(numbers: np.ndarray) -> bytes:
    """Compress small integers, their low bytes first and their (mostly empty) high bytes last."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(3).compress(planes.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]):
    """Blocks of texts: name, rows, the piece number at every position, pieces per row, and each distinct piece's place."""
    n = 0
    for batch in batches:
        for a, b in slices(batch["text"], BLOCK_BYTES):
            rows = batch.slice(a, b - a)
            starts, data, offsets = piece_starts(rows["text"])
            ends = np.append(starts[1:], len(data))[:len(starts)]
            names = prints(np.concatenate((data, np.zeros(8, np.uint8))), starts, ends)
            distinct, one, which, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(-count, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            per_row = np.diff(np.searchsorted(starts, offsets))
            digest = hashlib.blake2b(distinct.tobytes(), digest_size=8).hexdigest()
            yield f"{batch['partition'][0]}-{n}-{digest}", rows, rank[which], per_row, (distinct, rank, data, starts[one], ends[one])
            n += 1


def _distinct_pieces(buckets: int):
    """The distinct pieces of each block, packed by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, _, _, (distinct, rank, data, starts, ends) in _blocks(batches):
            bucket = (distinct % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            length = ends - starts
            numbers, lengths, texts = [], [], []
            full = np.flatnonzero(np.diff(bounds))
            for k in full:
                mine = order[bounds[k]:bounds[k + 1]]
                numbers.append(pack(rank[mine]))
                lengths.append(pack(length[mine]))
                texts.append(zstandard.ZstdCompressor(3).compress(data[spread(starts[mine], length[mine])[1]].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(full), pa.string()), pa.array(full, pa.int32()), pa.array(numbers, pa.binary()),
                                              pa.array(lengths, pa.binary()), pa.array(texts, pa.binary())],
                                             ["block", "part", "numbers", "lengths", "bytes"])
    return run


def _encode_pieces(rank_file):
    """Encode each distinct piece of a bucket once and answer every block that has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(rank_file.value).encode_ordinary
        known: dict[bytes, list[int]] = {}
        at = None
        for batch in batches:
            lengths, ids = [], []
            for part, packed, text in zip(*(batch[c].to_pylist() for c in ("part", "lengths", "bytes")), strict=True):
                if part != at:
                    at, known = part, {}
                ends = np.cumsum(unpack(packed)).tolist()
                text = zstandard.ZstdDecompressor().decompress(text)
                found, start = [], 0
                for end in ends:
                    piece = text[start:end]
                    start = end
                    if piece not in known:
                        known[piece] = encode(piece.decode())
                    found.append(known[piece])
                lengths.append(pack(np.fromiter(map(len, found), np.int64, len(found))))
                ids.append(pack(np.array([i for f in found for i in f], np.int64)))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["part"], batch["numbers"], pa.array(lengths, pa.binary()), pa.array(ids, pa.binary())],
                                             ["block", "part", "numbers", "lengths", "bytes"])
    return run


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's document ids and the piece numbers of their texts."""
    for name, rows, which, per_row, _ in _blocks(batches):
        ids = rows["doc_id"]
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([LAST], pa.int32()), pa.array([pack(which)], pa.binary()), pa.array([pack(per_row)], pa.binary()),
             pa.array([None], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)],
            ["block", "part", "numbers", "lengths", "bytes", "doc_ids"])


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the ids of a block's pieces in the places of the pieces."""
    numbers, lengths, ids = [], [], []
    for batch in batches:
        for r in range(batch.num_rows):
            number, length = unpack(batch["numbers"][r].as_py()), unpack(batch["lengths"][r].as_py())
            if batch["part"][r].as_py() != LAST:
                numbers.append(number)
                lengths.append(length)
                ids.append(unpack(batch["bytes"][r].as_py()))
                continue
            pieces = np.concatenate([*numbers, np.zeros(0, np.int64)])
            n = np.concatenate([*lengths, np.zeros(0, np.int64)])
            flat = np.concatenate([*ids, np.zeros(0, np.int64)]).astype("<u4")
            numbers, lengths, ids = [], [], []
            if len(pieces) != (number.max() + 1 if len(number) else 0):
                raise RuntimeError("the documents changed between two readings; store them before encoding")
            first, count = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
            first[pieces], count[pieces] = np.cumsum(n) - n, n
            rows, ends = batch["doc_ids"][r].values, np.cumsum(length)
            a = 0
            while a < len(rows):
                begin = ends[a - 1] if a else 0
                b = max(a + 1, int(np.searchsorted(ends, begin + 500_000, "right")))
                part = number[begin:ends[b - 1]]
                out = flat[spread(first[part], count[part])[1]]
                bounds = np.concatenate(([0], np.cumsum(count[part])))[ends[a:b] - begin]
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(a, b - a), pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(
                        np.concatenate(([0], bounds * 4)).astype(np.int32)), pa.py_buffer(out)])], ["doc_id", "ids"])
                a = b


def read_rank_file(path: str) -> bytes:
    """A tokenizer's rank file: one token in base64 and its id per line."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_file: bytes, buckets: int = 512, decoded: bool = False) -> DataFrame:
    """Encode every text with a byte-level BPE tokenizer, without special tokens.

    Input: `doc_id, text`; other columns are ignored. Returns one row per input row:
    `doc_id, ids`, with the token ids as little-endian unsigned 32-bit integers.
    A null or empty text has no ids. With `decoded` the ids are also decoded again, as
    `decode` would, in the same tasks.

    The documents are read twice and must come the same way both times, as a stored
    table does; if they do not, the job fails. `buckets` bounds what one task keeps:
    the distinct pieces of one bucket.
    """
    docs = docs.select("doc_id", "text", F.spark_partition_id().alias("partition"))
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    packed = "block string, part int, numbers binary, lengths binary, bytes binary"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.mapInArrow(_distinct_pieces(buckets), packed).repartition("part").sortWithinPartitions("part")
    ids = pieces.mapInArrow(_encode_pieces(shared), packed).withColumn("doc_ids", F.lit(None).cast(f"array<{id_type}>"))
    positions = docs.mapInArrow(_positions, f"{packed}, doc_ids array<{id_type}>")
    return (ids.unionByName(positions).repartition("block").sortWithinPartitions("block", "part")
            .mapInArrow(_round_trip(shared) if decoded else _assemble, f"doc_id {id_type}, ids binary" + ", decoded binary" * decoded))


def _decode(rank_file, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {i: t for t, i in parse_ranks(rank_file.value).items()}.__getitem__
        for batch in batches:
            texts = [None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(texts, pa.binary())], [*keep, "decoded"])
    return run


def _round_trip(rank_file):
    return lambda batches: _decode(rank_file, ["doc_id", "ids"])(_assemble(batches))


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add `decoded`, the bytes that each row's `ids` stand for. Null ids give null, an unknown id fails the job."""
    from pyspark.sql.types import BinaryType, StructType

    schema = StructType([f for f in encoded.schema if f.name != "decoded"]).add("decoded", BinaryType())
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)
    return encoded.mapInArrow(_decode(shared, schema.names[:-1]), schema)
