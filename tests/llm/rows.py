"""Texts made up for the tests, with the cases that every corpus operator must take."""

import random

from pyspark.sql import functions as F

WORDS = ("the of and river stone lantern copper barn window garden über café niño straße 42 7.5 it's don't we'll "
         "harvest morning letter bridge quiet yellow market winter paper").split()


def prose(rnd: random.Random, n: int) -> str:
    return "".join(rnd.choice(WORDS) + rnd.choice([" ", " ", " ", ", ", ". ", "\n", "  "]) for _ in range(n))


def edited(rnd: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rnd.randrange(len(words))] = rnd.choice(WORDS) + "x"
    return " ".join(words)


def texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Fresh texts, exact and near copies, one very long text, repeated rows and ids, nulls and blanks."""
    rnd = random.Random(seed)
    base = [prose(rnd, rnd.choice([3, 8, 60, 150, 300])) for _ in range(30)]
    long = prose(rnd, 12_000)
    more = [edited(rnd, base[k], rnd.choice([1, 2, 4, 9])) for k in range(20) for _ in range(2)]
    rows: list[tuple[int | None, str | None]] = list(enumerate([*base, *more, *base[:6], long, long + " end", "", " \n", "!?", "A", None, None]))
    return [*rows, rows[0], rows[0], (3, base[9]), (None, base[5]), (None, None), (None, prose(rnd, 50))]


def frame(spark, rows, value: str = "text"):
    """The rows as a table whose other columns bear names that operators use themselves."""
    df = spark.createDataFrame(rows, f"doc_id long, {value} string").repartition(3)
    return df.withColumns({c: F.lit(1) for c in ("row", "kept", "score", "base", "hits", "n", "key", "label", "src")})


def sortable(rows):
    return sorted(rows, key=repr)
