"""Document quality from the quality of lines: a linear-chain conditional random field.

Every line of a text is good or bad. How likely each is follows from the line's
shape, from that of the lines before and after it, and from what its neighbours are.
The field's forward and backward sums give each line's probability of being good, and
the mean over a text, weighted by the length of lines, is the text's quality.

Labels are known for whole texts only, so in training every line bears its text's
label; lines that good and bad texts share are then told apart by their neighbours.

With two states, a step along the chain is a 2x2 matrix, and the sums up to every line
are products of matrices. They are found by doubling for all lines of all texts at
once: the matrix of a text's first line has equal rows, so nothing passes from one
text to the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from strata.llm.carry import packed, unpacked
from strata.llm.language import sample
from strata.llm.words import SPACED, prints, runs, slices, utf8

BAD, GOOD = 0, 1
BINS = 12
IN_LINE = np.ones(256, bool)
IN_LINE[[10, 13]] = False
UPPER, LETTER, DIGIT, SYMBOL = (np.zeros(256, bool) for _ in range(4))
UPPER[65:91] = LETTER[65:91] = LETTER[97:123] = LETTER[128:] = DIGIT[48:58] = True
#: Signs that are rare in prose; its own are full stops, commas, quotes, brackets and the like.
SYMBOL[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~!"]] = True
ENDS = np.isin(np.arange(256), [ord(c) for c in ".?!:"])


def line_shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shape of each line (one row of numbers), its bytes, and the `rows + 1` bounds of each text's lines.

    Empty lines are left out, but a text without any other has one.
    """
    data, offsets = utf8(texts)
    starts, ends = runs(IN_LINE[data], offsets)
    row = np.searchsorted(offsets, starts, "right") - 1
    bare = np.setdiff1d(np.arange(len(texts)), row)
    order = np.argsort(np.concatenate((row, bare)), kind="stable")
    starts, ends = np.concatenate((starts, offsets[bare]))[order], np.concatenate((ends, offsets[bare]))[order]
    bounds = np.searchsorted(np.concatenate((row, bare))[order], np.arange(len(texts) + 1))

    def inside(marks: np.ndarray, a: np.ndarray = starts, b: np.ndarray = ends) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marks)))
        return total[b] - total[a]

    size = ends - starts
    letters = np.maximum(inside(LETTER[data]), 1)
    word, word_end = runs(SPACED[data], offsets)
    first, last = np.searchsorted(word, starts), np.searchsorted(word, ends)
    n = np.maximum(last - first, 1)
    name = prints(np.concatenate((data, np.zeros(8, np.uint8))), word, word_end)
    repeats = np.concatenate(([False], name[1:] == name[:-1]))[:len(name)]
    odd_end = SYMBOL[data[word_end - 1]]
    ending = np.where(size > 0, ENDS[np.concatenate((data, [0]))[np.maximum(ends - 1, 0)]], False)
    return np.stack([np.log2(size + 1), inside(UPPER[data]) / letters, inside(DIGIT[data]) / np.maximum(size, 1), inside(SYMBOL[data]) / np.maximum(size, 1),
                     size / n, inside(repeats, first, last) / n, inside(odd_end, first, last) / n, ending], 1), size, bounds


@dataclass
class LineModel:
    """For each number of a shape: the bounds of its bins, and what each bin of the line and its neighbours says for good."""

    edges: np.ndarray  # numbers x (BINS - 1)
    weights: np.ndarray  # (line, before, after) x numbers x (BINS + 1); the last bin means no such line
    steps: np.ndarray  # from bad or good, to bad or good


def bins(shapes: np.ndarray, bounds: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The places in the weights of each line's own shape and those of its neighbours."""
    own = np.stack([np.searchsorted(e, shapes[:, k], "right") for k, e in enumerate(edges)], 1)
    missing = np.full((1, own.shape[1]), BINS)
    before, after = np.concatenate((missing, own[:-1])), np.concatenate((own[1:], missing))
    before[bounds[:-1]] = after[bounds[1:] - 1] = BINS
    width = own.shape[1] * (BINS + 1)
    place = np.arange(own.shape[1]) * (BINS + 1)
    return np.concatenate([own + place, before + place + width, after + place + 2 * width], 1)


def _products(m: np.ndarray, longest: int) -> np.ndarray:
    """The product of all matrices up to each place, scaled, by doubling; texts have at most `longest` lines."""
    out, step = m, 1
    while step < longest:
        joined = out[:-step] @ out[step:]
        out = np.concatenate((out[:step], joined / joined.sum((1, 2), keepdims=True)))
        step *= 2
    return out


def chances(places: np.ndarray, bounds: np.ndarray, model: LineModel) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each line's two states, and of each line's state together with that of the line before."""
    say = model.weights.ravel()[places].sum(1)
    emit = np.stack([np.exp(-np.maximum(say, 0)), np.exp(np.minimum(say, 0))], 1)
    m = np.exp(model.steps)[None] * emit[:, None]
    m[bounds[:-1]] = emit[bounds[:-1], None]
    longest = int(np.diff(bounds).max(initial=1))
    forward = _products(m, longest)[:, 0]
    back = _products(m[::-1].transpose(0, 2, 1), longest)[::-1].transpose(0, 2, 1)  # from each line to the end
    later = np.concatenate((back[1:].sum(2), np.ones((1, 2))))
    both = forward * later
    pairs = np.concatenate((np.ones((1, 2)), forward[:-1]))[:, :, None] * m * later[:, None]
    return both / both.sum(1, keepdims=True), pairs / pairs.sum((1, 2), keepdims=True)


def fit(texts: pa.Array, good: np.ndarray, rounds: int = 150) -> LineModel:
    """Fit the field to texts with known labels by gradient steps on the likelihood of their lines' states."""
    shapes, _, bounds = line_shapes(texts)
    edges = np.stack([np.quantile(column, np.arange(1, BINS) / BINS) for column in shapes.T]) if len(texts) else np.zeros((shapes.shape[1], BINS - 1))
    model = LineModel(edges, np.zeros((3, shapes.shape[1], BINS + 1)), np.zeros((2, 2)))
    if not len(texts):
        return model
    places = bins(shapes, bounds, edges)
    state = np.repeat(good.astype(np.int64), np.diff(bounds))
    inner = np.setdiff1d(np.arange(len(state)), bounds[:-1])
    seen = np.bincount(3 * state[inner], minlength=4).reshape(2, 2)  # all lines of a text share its label
    moves = [np.zeros(model.weights.size + 4) for _ in range(2)]
    for k in range(1, rounds + 1):
        line, pair = chances(places, bounds, model)
        slope = np.concatenate((
            np.bincount(places.ravel(), np.repeat(state - line[:, GOOD], places.shape[1]), model.weights.size) - 0.1 * model.weights.ravel(),
            (seen - pair[inner].sum(0)).ravel() - model.steps.ravel())) / len(state)
        for moment, value, keep in zip(moves, (slope, slope ** 2), (0.9, 0.99), strict=True):
            moment *= keep
            moment += (1 - keep) * value
        change = 0.1 * (moves[0] / (1 - 0.9 ** k)) / (np.sqrt(moves[1] / (1 - 0.99 ** k)) + 1e-9)
        model.weights += change[:-4].reshape(model.weights.shape)
        model.steps += change[-4:].reshape(2, 2)
    return model


def learn(docs: DataFrame, labels: DataFrame, texts_per_label: int = 2000, bytes_per_label: int = 4_000_000) -> LineModel:
    """Fit a model on a bounded sample of labelled texts.

    Takes `doc_id, text` and `doc_id, quality` (1 good, 0 bad); rows without a text or
    a label are not used. Of each label, at most `texts_per_label` documents are drawn by
    a hash of their id, and no more once their different texts hold `bytes_per_label` bytes.
    """
    known = labels.select("doc_id", "quality").where(F.col("doc_id").isNotNull() & F.col("quality").isin(BAD, GOOD))
    drawn = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_label) for q in (BAD, GOOD)]
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", F.col("quality").alias("lang"))
    rows = sample(labelled, texts_per_label, bytes_per_label).orderBy("lang", "text").toArrow().combine_chunks()
    return fit(rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string()), rows["lang"].to_numpy())


def text_quality(texts: pa.Array, model: LineModel) -> np.ndarray:
    """Each text's share of good lines, weighted by their bytes."""
    shapes, size, bounds = line_shapes(texts)
    good = chances(bins(shapes, bounds, model.edges), bounds, model)[0][:, GOOD]
    weight = np.maximum(size, 1)
    return np.clip(np.add.reduceat(good * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1]), 0, 1)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], 1 << 20):
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_pydict({"row": rows["row"], "text": rows["text"], "quality": pa.array(text_quality(rows["text"], model.value))})
    return run


def with_quality(docs: DataFrame, model: LineModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Score the quality of each text with a model from `learn`.

    Returns one row per input row: the columns `keep`, then `score` from 0 to 1. Only
    `text` is looked at; a null, empty or blank text counts as one empty line.
    """
    rows = packed(docs, keep)
    found = rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), StructType([*rows.schema]).add("quality", DoubleType()))
    return unpacked(found, keep, F.col("quality").alias("score"))
