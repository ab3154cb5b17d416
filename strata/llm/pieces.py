"""Split texts into the pieces that a byte-level BPE tokenizer encodes one by one, as NumPy arrays."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from strata.llm.groups import spread
from strata.llm.words import prints, utf8

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
OTHER, LETTER, NUMBER, SPACE = range(4)


@lru_cache(maxsize=4)
def parse_ranks(file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines())}


@lru_cache(maxsize=4)
def encoder(file: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, without special tokens."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=parse_ranks(file), special_tokens={})


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Each character's class, asked of the tokenizer library so that both always agree on Unicode."""
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(map(chr, points))
    single = {bytes([b]): b for b in range(256)}
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        ids = tiktoken.Encoding(f"class {kind}", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(text)
        classes[np.frombuffer(bytes(ids).decode().encode("utf-32-le"), np.uint32)] = kind
    return classes


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte of a UTF-8 text belongs to."""
    table = character_classes()
    out = table[:256].copy()
    out[128:] = OTHER
    out = out[data]
    for size, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        at = np.flatnonzero((data & (0xFF ^ mask)) == low)
        point = (data[at] & mask).astype(np.int64)
        for k in range(1, size):
            point = point << 6 | data[at + k] & 0x3F
        kind = table[point]
        for k in range(size):
            out[at + k] = kind
    return out


def piece_starts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each piece of each text starts, with the text's bytes and row offsets.

    Pieces follow one another without a gap. They are runs of letters, digits or
    other signs, each with one plain space before it if there is one; white space
    that is left over; and English contractions after an apostrophe.
    """
    data, offsets = utf8(column)
    kind = byte_classes(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = edge[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    first = np.flatnonzero(start)
    # a run whose neighbour before it, in the same text, is white space
    after_space = first[(kind[first] != SPACE) & ~edge[first]]
    after_space = after_space[kind[after_space - 1] == SPACE]
    plain = data[after_space - 1] == 32
    start[after_space[plain]] = False
    start[after_space[plain] - 1] = True
    last = after_space[~plain] - 1
    while len(back := np.flatnonzero((data[last] & 0xC0) == 0x80)):
        last[back] -= 1
    start[last] = True

    quote = np.flatnonzero((data == 39) & start)
    quote = quote[(quote + 1 < len(data))]
    quote = quote[start[quote + 1] & ~edge[quote + 1] & (kind[quote + 1] == LETTER)]
    spare = np.concatenate((data, np.zeros(4, np.uint8)))
    for ending in ENDINGS:
        hit = quote.copy()
        for k, byte in enumerate(ending, 1):
            hit = hit[(spare[hit + k] == byte) & ~edge[np.minimum(hit + k, len(data))]]
        start[hit + 1] = False
        end = hit + 1 + len(ending)
        start[end[end < len(data)]] = True
    return np.flatnonzero(start), data, offsets


def encode_texts(column: pa.Array, file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and the `rows + 1` bounds of each text's ids; equal pieces are encoded once."""
    starts, data, offsets = piece_starts(column)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    _, one, which = np.unique(prints(np.concatenate((data, np.zeros(8, np.uint8))), starts, ends), return_index=True, return_inverse=True)
    text, encode = data.tobytes(), encoder(file).encode_ordinary
    ids = [encode(text[a:b].decode()) for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
    count = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for some in ids for i in some), np.int64, int(count.sum()))
    each = count[which]
    bounds = np.concatenate(([0], np.cumsum(each)))[np.searchsorted(starts, offsets)]
    return flat[spread((np.cumsum(count) - count)[which], each)[1]], bounds
