"""Line quality against a sum over all ways to label the lines, and on held-out texts."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strata.llm import quality
from tests.llm.rows import frame, prose, texts


def _made_up(rnd):
    """An invented good text, or one whose middle is shouting, symbols or repeats."""
    good = [prose(rnd, 12).replace("\n", " ").strip().capitalize() + "." for _ in range(rnd.randrange(1, 6))]
    if rnd.random() < 0.5:
        return 1, "\n".join(good)
    spoil = rnd.choice([str.upper, lambda t: t.replace(" ", "%% "), lambda t: (t.split()[0] + " ") * 12])
    return 0, "\n".join([*good[:1], *(spoil(t) for t in good * 4)])


def test_chances_are_sums_over_all_labellings():
    rnd = random.Random(3)
    column = pa.array(["one line", None, "", "a\nb!! C\n\n\r\nd 1 2", *(_made_up(rnd)[1] for _ in range(8))])
    shapes, size, bounds = quality.line_shapes(column)
    assert np.diff(bounds)[:4].tolist() == [1, 1, 1, 3] and size[:6].tolist() == [8, 0, 0, 1, 5, 5]
    model = quality.fit(column, np.array([1, 0] * 6), rounds=30)
    places = quality.bins(shapes, bounds, model.edges)
    say = model.weights.ravel()[places].sum(1)
    got = quality.chances(places, bounds, model)[0][:, quality.GOOD]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a > 10:
            continue
        ways = np.array(list(product((0, 1), repeat=b - a)))
        weight = np.exp(ways @ say[a:b] + model.steps[ways[:, :-1], ways[:, 1:]].sum(1))
        assert np.allclose(got[a:b], weight @ ways / weight.sum())


def test_quality_of_held_out_texts(spark):
    rnd = random.Random(4)
    rows = [(k, *_made_up(rnd)) for k in range(500)]
    labels = spark.createDataFrame([(k, q) for k, q, _ in rows if k < 300] + [(None, 1), (5, None), (900, 1)], "doc_id long, quality int")
    docs = spark.createDataFrame([(k, t) for k, _, t in rows], "doc_id long, text string")
    model = quality.learn(docs, labels, texts_per_label=120)
    got = {r.doc_id: r.score for r in quality.with_quality(docs, model).collect()}
    assert np.mean([(got[k] >= 0.5) == q for k, q, _ in rows[300:]]) > 0.97
    long = "\n".join(t for _, q, t in rows if q) * 20
    odd = quality.with_quality(frame(spark, [*texts(), (900, long)]).withColumn("quality", F.lit(7)), model, keep=("doc_id", "quality", "text", "row"))
    found = odd.collect()
    assert len(found) == len(texts()) + 1 and all(0 <= r.score <= 1 and r.quality == 7 and r.row == 1 for r in found)
    assert next(r.score for r in found if r.doc_id == 900) > 0.8
    unknown = quality.with_quality(docs.limit(3), quality.learn(docs, labels.limit(0)))
    assert {r.score for r in unknown.collect()} == {0.5}
    assert quality.with_quality(docs.limit(0), model).count() == 0
