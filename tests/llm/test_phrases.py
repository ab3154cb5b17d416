"""Phrases against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import phrases
from tests.llm.rows import sortable, texts
from tests.llm.test_words import LOWER


def expected_phrases(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().translate(LOWER)):
            w = re.findall(rb"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts[lang].update(tuple(w[k:k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        found = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        out += [(lang, k, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return out


@pytest.mark.parametrize(("most", "ranked"), [(2000, phrases.RANKED), (7, 5), (2000, 0)])
def test_phrases(spark, most, ranked):
    rnd = random.Random(6)
    rows = [(t, rnd.choice(["en", "de", None])) for s in range(3) for _, t in texts(s)]
    table = spark.createDataFrame(rows, "text string, lang string").withColumns({c: F.lit(1) for c in ("n", "print", "word", "language", "a")})
    got = phrases.phrases(table.repartition(4), most=most, ranked=ranked).collect()
    expected = expected_phrases(rows, 10, most)
    assert len(expected) > 20 and sortable(map(tuple, got)) == sortable(expected)


def test_dense_and_sparse_tiles_count_alike():
    rnd = np.random.default_rng(2)
    names = phrases.mix(np.arange(40, dtype=np.uint64))
    left, right = names[np.minimum(rnd.geometric(0.1, 5000), 39)], names[np.minimum(rnd.geometric(0.1, 5000), 39)]
    some = phrases.Frequent(names[:30], np.zeros(0, np.uint8))
    expected = Counter(zip(left.tolist(), right.tolist()))
    for tile in (4, 8, 512):
        a, b, n = phrases.count_pairs(left, right, some, some, tile)
        assert len(a) == len(expected) and dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == expected


def test_rare_pairs_travel_in_packs():
    rnd = np.random.default_rng(3)
    names = phrases.mix(np.arange(300, dtype=np.uint64))
    expected, moved = Counter(), []
    for _ in range(4):
        left, right = names[rnd.integers(300, size=50_000)], names[rnd.integers(300, size=50_000)]
        expected.update(zip(left.tolist(), right.tolist()))
        moved.append(phrases.packs(left, right, np.ones(len(left), np.int64)))
    assert sum(len(m) for m in moved) <= 4 << phrases.PACK_BITS
    rows = pa.Table.from_batches(moved).sort_by("pack").combine_chunks().to_batches(1000)
    got = {}
    for found in phrases._add_up(3)(iter(rows)):
        left, right = (found[c].to_numpy().astype(np.uint64).tolist() for c in ("left", "right"))
        got |= dict(zip(zip(left, right), found["a"].to_pylist()))
    assert got == {pair: n for pair, n in expected.items() if n >= 3}


def test_scores_are_exact_and_empty_tables_have_no_phrases(spark):
    big = 999_999_999_999_989
    got = spark.range(1).select(F.lit(big - 5).alias("a"), F.lit(big).alias("l"), F.lit(big - 2).alias("r")).select(phrases._score("a", "l", "r")).first()[0]
    assert got == 10**6 * (big - 5) ** 2 // (big * (big - 2))
    assert phrases.phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.phrases(spark.createDataFrame([(None, None), ("", "en"), (" ", "en")], "text string, lang string")).count() == 0
