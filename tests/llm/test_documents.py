"""Corpus operators on whole texts against brute force."""

import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, language, near_duplicates, repeated_passages, token_counts, training_order
from strata.llm.pieces import encoder
from strata.session import new_work_path
from tests.llm.rows import frame, sortable, texts
from tests.llm.test_words import LOWER


@pytest.fixture(scope="module")
def rank_file():
    return bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _components(rows, linked):
    """The smallest id of each row's component, by union-find over all pairs."""
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if linked(a, b):
                parent[find(a)] = find(b)
    ids = {}
    for k, (i, _) in enumerate(rows):
        ids.setdefault(find(k), []).append(i)
    return [min((i for i in ids[find(k)] if i is not None), default=None) for k in range(len(rows))]


def test_near_duplicates(spark):
    rows, sets = texts(), []
    for _, text in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(LOWER))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    expected = _components(rows, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert sortable(map(tuple, got)) == sortable((i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, expected))


def test_documents_without_ids_read_each_text_once(spark, monkeypatch):
    # made-up pairs of near copies, none of them with an id
    rows = [(None, " ".join(f"w{k}x{j}" for j in range(30)) + end) for k in range(60) for end in ("", " end")]
    read = spark.sparkContext.accumulator(0)
    full_sets = near_duplicates._full_sets

    def counted(batches):
        def seen():
            for batch in batches:
                read.add(batch.num_rows)
                yield batch
        return full_sets(seen())

    monkeypatch.setattr(near_duplicates, "_full_sets", counted)
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.count() == 60 and read.value == 120


@pytest.mark.parametrize("block", [1000, 3])
def test_a_large_group_is_compared_in_blocks(spark, block):
    rows = [(k, " ".join([*(f"w{j}" for j in range(60)), f"end{k}"])) for k in range(40)]
    got = near_duplicates.near_duplicates(frame(spark, rows), block=block).collect()
    assert {r.component_id for r in got} == {0} and [r.doc_id for r in got if r.kept] == [0]


def test_repeated_passages(spark):
    rows = texts()
    all_bytes = [(t or "").encode() for _, t in rows]
    count = Counter(b[k:k + 400] for b in all_bytes for k in range(len(b) - 399))
    expected = []
    for (i, _), b in zip(rows, all_bytes):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if count[b[k:k + 400]] > 1:
                gone[k:k + 400] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])))).tolist()
        expected.append((i, len(b), list(zip(edges[::2], edges[1::2])), bytes(np.frombuffer(b, np.uint8)[~gone])))
    for block in (4000, 2):
        got = repeated_passages.remove_repeated_passages(frame(spark, rows), block).collect()
        assert sortable((r.doc_id, r.n_bytes, [(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in got) == sortable(expected)


def test_work_on_repeated_passages_grows_with_the_texts(spark, monkeypatch):
    # made-up texts that share 300 bytes between different beginnings and ends
    rows = [(k, " ".join(f"{k}a{j}" for j in range(60)) + "shared part " * 25 + " ".join(f"{k}b{j}" for j in range(60))) for k in range(60)]
    compare, read = repeated_passages._repeated, []

    def counted(batches):
        def seen():
            for batch in batches:
                read[-1].add(batch.num_rows)
                yield batch
        return compare(seen())

    monkeypatch.setattr(repeated_passages, "_repeated", counted)
    for n in (30, 60):
        read.append(spark.sparkContext.accumulator(0))
        got = repeated_passages.remove_repeated_passages(frame(spark, rows[:n]), 2).collect()
        assert all(not r.removed for r in got)
    assert 0 < read[1].value <= 2.2 * read[0].value


def test_benchmark_hits(spark):
    rows = texts()
    items = [(1, rows[2][1]), (2, "the river"), (3, rows[7][1][40:400]), (4, None), (5, "!!"), (None, rows[11][1]), (2, "the river"), (6, "nowhere to be found")]
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows: dict[tuple, set] = {}
    for i, text in items:
        w = re.findall(pattern, (text or "").encode().translate(LOWER))
        for k in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[k:k + 13]), set()).add(i)
    expected = []
    for i, text in rows:
        w, hit, found = re.findall(pattern, (text or "").encode().translate(LOWER)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        expected.append((i, len(w), len(hit), sorted(found - {None})))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_windows in (1 << 20, 60):
        got = decontaminate.benchmark_hits(frame(spark, rows), benchmark, part_windows=part_windows).collect()
        assert sortable((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in got) == sortable(expected)
        got = decontaminate.benchmark_words(frame(spark, rows), benchmark, part_windows=part_windows).collect()
        assert sortable(map(tuple, got)) == sortable(e[:3] for e in expected)
    assert decontaminate.benchmark_hits(frame(spark, rows), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_many_items_of_one_text_are_cut_once(spark):
    text = " ".join(f"w{k}" for k in range(40))
    benchmark = spark.createDataFrame([(k, text) for k in range(3000)] + [(3000, text + " end")], "item_id long, text string")
    docs = frame(spark, [(1, text), (2, "x " + text + " end"), (3, "w1 w2"), (4, None)])
    assert decontaminate.item_windows(docs, benchmark).count() == 28 + 29
    got = {r.doc_id: (r.n_hit, sorted(r["items"])) for r in decontaminate.benchmark_hits(docs, benchmark).collect()}
    assert got == {1: (40, list(range(3001))), 2: (41, list(range(3001))), 3: (0, []), 4: (0, [])}


def test_encoding_and_decoding(spark, rank_file):
    rows = texts()
    encode = encoder(rank_file).encode_ordinary
    got = bpe.decode(bpe.encode(frame(spark, rows), rank_file, buckets=7), rank_file).collect()
    assert sortable((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded.decode()) for r in got) == sortable(
        (i, encode(t or ""), t or "") for i, t in rows)


def test_training_order(spark, rank_file):
    for total in (1, 2, 5, 1000, 4097):
        places = training_order.slots(np.arange(total), total, key=9)
        assert sorted(places.tolist()) == list(range(total))
    rows = texts()
    encode = encoder(rank_file).encode_ordinary
    path, docs = new_work_path(spark, "order"), frame(spark, rows).checkpoint()
    total = training_order.write_training_order(docs, rank_file, path, key=3, length=64, per_shard=40)
    records = training_order.read_training_order(spark, path, length=64).orderBy("shard", "record").collect()
    assert {len(r.ids) for r in records} == {128} and [(r.shard, r.record) for r in records] == [(s // 40, s % 40) for s in range(total)]
    # the stream of each input partition, cut into sequences, and where each one lies by its slot
    expected = []
    for part in docs.select("text").rdd.glom().collect():
        stream = [t for (text,) in part for t in (*encode(text or ""), 50256)]
        stream += [50256] * (-len(stream) % 64)
        expected += [stream[k:k + 64] for k in range(0, len(stream), 64)]
    assert len(expected) == total
    places = training_order.slots(np.arange(total), total, key=3)
    assert [np.frombuffer(records[s].ids, "<u2").tolist() for s in places] == expected
    number = total // 2
    with open(next(Path(path.removeprefix("file:")).glob(f"shard={places[number] // 40}/part*")), "rb") as file:
        file.seek(places[number] % 40 * 130)
        assert np.frombuffer(file.read(128), "<u2").tolist() == expected[number]
    later = training_order.read_training_order(spark, path, length=64, start=5).orderBy("shard", "record").collect()
    assert later == [r for r in records if r.record >= 5]


def test_token_counts_across_blocks_and_files(spark, tmp_path):
    stream = [5, 6, 9, 9, 1, 2, 3, 4, 5, 6, 7, 8, 9, 1, 9, 2, 2]  # 9 separates documents
    for k, (a, b) in enumerate([(0, 3), (3, 4), (4, 11), (11, 17)]):
        (tmp_path / f"part-{k}").write_bytes(np.array(stream[a:b], "<u2").tobytes())
    for block in (1, 2, 3, 100):
        got = token_counts.token_counts(spark, f"file://{tmp_path}", separator=9, block=block).orderBy("document").collect()
        assert [(r.document, r.start, r.n_tokens) for r in got] == [(0, 0, 2), (1, 3, 0), (2, 4, 8), (3, 13, 1), (4, 15, 2)]


def test_languages(spark):
    # made-up texts in three invented languages, told apart by their syllables
    import random
    rnd = random.Random(8)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "über"], "cc": ["que", "ción", "ado", "ñ"]}

    def text(lang):
        return " ".join("".join(rnd.choice(syllables[lang]) for _ in range(rnd.randrange(1, 5))) for _ in range(rnd.randrange(1, 80)))

    rows = [(k, text(lang), lang) for k in range(120) for lang in syllables]
    labelled = spark.createDataFrame([*rows, (1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string")
    model = language.learn(labelled, texts_per_language=50)
    tests = [(lang, text(lang)) for _ in range(60) for lang in syllables]
    asked = frame(spark, [*((k, t) for k, (_, t) in enumerate(tests)), (900, None), (901, ""), (902, "12 !?"), (903, "漢字" * 50)])
    got = {r.doc_id: r for r in language.identify(asked, model).collect()}
    assert np.mean([got[k].lang_pred == lang for k, (lang, _) in enumerate(tests)]) > 0.98
    assert all(got[k].lang_pred == "und" and got[k].score == 0 for k in (900, 901, 902))
    assert got[903].bits_per_byte >= 8 and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.identify(asked, language.learn(labelled.limit(0))).collect()} == {"und"}


def test_a_language_of_long_texts_is_learned(spark):
    # made-up texts: all of "bb" are longer than a whole sample may be
    short, long = "kato miru toka " * 20, "schung einüber ungein " * 60_000
    labelled = spark.createDataFrame([*((short + str(k), "aa") for k in range(20)), *((long + str(k), "bb") for k in range(3))], "text string, lang string")
    sizes = {r.lang: r.n for r in language.sample(labelled, 10, 1_000_000).groupBy("lang").agg(F.count("text").alias("n")).collect()}
    assert sizes == {"aa": 10, "bb": 1}
    for some in (labelled, labelled.where("lang = 'bb'")):
        got = language.identify(frame(spark, [(1, "ungein schung einüber")]), language.learn(some, bytes_per_language=1_000_000)).first()
        assert got.lang_pred == "bb" and got.bits_per_byte < 2


def test_copies_count_once_in_a_language(spark):
    # made-up texts: few different ones, each many times
    rows = [(f"kato miru toka {k % 10}", "aa") for k in range(5000)]
    drawn = language.sample(spark.createDataFrame(rows, "text string, lang string"), 4, 1_000_000).collect()
    assert len(drawn) == len({r.text for r in drawn}) == 4


def test_runs_are_counted_once_however_texts_are_dealt(spark):
    # made-up texts in two invented languages
    rows = [(f"kato miru {k} toka", "aa") for k in range(60)] + [(f"schung {k} über", "bb") for k in range(30)] + [("ab", "cc")]
    expected = Counter((lang, n << 32 | int.from_bytes(t.encode()[k:k + n], "big")) for t, lang in rows for n in range(1, 5) for k in range(len(t.encode()) - n + 1))
    seen = []
    for parts in (1, 17):
        texts_by_language = spark.createDataFrame(rows, "text string, lang string").repartition(parts).repartition(parts, "lang").sortWithinPartitions("lang")
        found = texts_by_language.mapInArrow(language._count_runs, "lang string, run long, n long").collect()
        seen.append(len(found))
        assert {(r.lang, r.run): r.n for r in found} == expected
    assert seen == [len(expected)] * 2


def test_runs_of_a_long_text_are_counted_once():
    data = np.random.default_rng(3).integers(97, 100, 2 * language.PIECE + 2).astype(np.uint8).tobytes()
    batch = pa.RecordBatch.from_pydict({"text": [data.decode()], "lang": ["aa"]})
    got = Counter()
    for part in language._count_runs(iter([batch])):
        got.update(dict(zip(part["run"].to_pylist(), part["n"].to_pylist())))
    assert got == Counter(n << 32 | int.from_bytes(data[k:k + n], "big") for n in range(1, 5) for k in range(len(data) - n + 1))


def test_empty_tables(spark, rank_file):
    none = frame(spark, texts()[:1]).limit(0)
    path = new_work_path(spark, "order")
    assert training_order.write_training_order(none, rank_file, path) == 0
    for df in (near_duplicates.near_duplicates(none), repeated_passages.remove_repeated_passages(none), bpe.encode(none, rank_file),
               decontaminate.benchmark_hits(none, none.withColumnRenamed("doc_id", "item_id"))):
        assert df.count() == 0
