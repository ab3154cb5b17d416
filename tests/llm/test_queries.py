"""The corpus jobs over stored tables: their digests and counts against plain versions."""

import hashlib
import os
import re

import numpy as np
import pytest

from strata.llm import queries
from strata.llm.bpe import read_rank_file
from strata.llm.pieces import encoder
from strata.session import new_work_path
from tests.llm.rows import frame, sortable, texts

# Made-up personal data for the test: none of the addresses, numbers or cards exist.
PERSONAL = [
    (1, "Write to ann.lee@mail.example or call +1 555 010 0199.", "email:9:29,phone:38:53"),
    (2, "Host 10.0.0.256 is wrong, 10.0.0.25 is right; card 4111 1111 1111 1111.", "ip:26:35,card:51:70"),
    (3, "é a@b.example 4111 1111 1111 1112", "email:2:13"),
    (4, None, ""), (5, "", ""), (6, "Nothing here.", ""),
]


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_path(spark, "tables")
    frame(spark, texts()).write.parquet(f"{path}/documents.parquet")
    return path


def test_digests_of_personal_data(spark):
    path = new_work_path(spark, "tables")
    spark.createDataFrame([r[:2] for r in PERSONAL], "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, path).collect()}
    for doc_id, _, spans in PERSONAL:
        kinds = [s.split(":")[0] for s in spans.split(",")]
        row = got[doc_id]
        assert row.base_sha256 == sha(spans), doc_id
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [kinds.count(k) for k in ("email", "ip", "card", "phone")]
        assert set(spans.split(",")) - {""} <= set(row.spans.split(","))


def test_digests_of_token_ids(spark, folder):
    encode = encoder(read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))).encode_ordinary
    expected = []
    for doc_id, text in texts():
        ids = np.array(encode(text or ""), "<u4")
        expected.append((doc_id, len(ids), sha(ids.tobytes()), sha(text or "")))
    assert sortable(map(tuple, queries.token_round_trip(spark, folder).collect())) == sortable(expected)


def test_digests_of_benchmark_items(spark, folder):
    items = [("b", texts()[2][1]), ("a", texts()[2][1]), ("c", "nowhere to be found"), ("a", texts()[2][1])]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = queries.benchmark_contamination(spark, folder).where("doc_id = 2").collect()
    n = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts()[2][1].lower()))
    assert {tuple(r) for r in got} == {(2, n, n, 2, sha("a,b"), True)}
    empty = queries.benchmark_contamination(spark, folder).where("n_words = 0").collect()
    assert len(empty) > 3 and {tuple(r)[1:] for r in empty} == {(0, 0, 0, sha(""), False)}


def test_digests_of_texts_without_repeats(spark, folder):
    found = queries.repeated_passage_removal(spark, folder).collect()
    size = {(i, len((t or "").encode())) for i, t in texts()}
    assert {(r.doc_id, r.n_bytes) for r in found} == size
    whole = {(i, sha(t or "")) for i, t in texts()}
    assert all(((r.doc_id, r.kept_sha256) in whole) == (r.n_removed == 0) and (r.n_spans > 0) == (r.n_removed > 0) for r in found)
    assert any(r.n_removed == r.n_bytes > 0 and r.kept_sha256 == sha("") and r.n_spans == 1 for r in found)
