"""Words and tokenizer pieces against regular expressions."""

import os
import random
import re

import pyarrow as pa
import pytest
import regex

from strata.llm import pieces, words
from tests.llm.rows import texts

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@pytest.mark.parametrize("table, pattern", [(words.SPACED, rb"[^\x20\x09-\x0D]+"), (words.ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_are_those_of_the_pattern(table, pattern):
    column = [t for _, t in texts()]
    found = words.words(pa.array(column, pa.string()), table)
    prints: dict[bytes, int] = {}
    for r, text in enumerate(column):
        expected = re.findall(pattern, (text or "").encode().translate(LOWER))
        mine = found.prints[found.rows[r]:found.rows[r + 1]].tolist()
        assert len(mine) == len(expected)
        assert all(prints.setdefault(w, p) == p for w, p in zip(expected, mine))
    assert len(set(prints.values())) == len(prints)


def test_pieces_are_those_of_the_tokenizer_pattern():
    rnd = random.Random(5)
    letters = ["'"] * 5 + list("  \n\t strevmldxAZ19.,-é日　 😀½") + ["'s", "'re", " '", "  "]
    column = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(30))) for _ in range(5000)] + ["", None]
    starts, data, offsets = pieces.piece_starts(pa.array(column))
    edges = [*starts.tolist(), len(data)]
    mine = [data[a:b].tobytes().decode() for a, b in zip(edges, edges[1:])]
    assert mine == [p for t in column for p in regex.findall(pieces.PATTERN, t or "")]


def test_texts_are_encoded_as_the_tokenizer_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        rank_file = file.read()
    column = [t for _, t in texts(2)]
    ids, bounds = pieces.encode_texts(pa.array(column), rank_file)
    encoder = pieces.encoder(rank_file)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [encoder.encode_ordinary(t or "") for t in column]
