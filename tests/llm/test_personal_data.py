"""Personal data spans against regular expressions; all data is made up for the test."""

import random
import re

from pyspark.sql import functions as F

from strata.llm import personal_data as P
from tests.llm.rows import frame, prose, sortable, texts

RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _base(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, rule in RULES.items():
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and _luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def _rows():
    rnd = random.Random(6)
    parts = ["a.b@c.de", "x@y", "x@y.z@w.v", "%q@h.com%r@h.org", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.0.0.1", "4111 1111 1111 1111",
             "4111-1111-1111-1111 2", "4111111111111112", "4041894974608795", "+1 (988) 555-2485", "+49 30 1234", "+1", "12 34", "😀", "é", " ", "  ", "-", ".", "\n"]
    made = [(100 + k, "".join(rnd.choice(parts) + rnd.choice(["", " ", " x "]) for _ in range(rnd.randrange(1, 12)))) for k in range(600)]
    return [*texts(), *made, (1, "7" * 5000), (2, "a." * 3000 + "b@c.d"), (3, "a@b" + ".c" * 5000)]


def test_base_spans(spark):
    rows = _rows()
    got = P.with_base_spans(frame(spark, rows).drop("base")).collect()
    assert sortable((r.doc_id, [tuple(s) for s in r.base]) for r in got) == sortable((i, _base(t or "")) for i, t in rows)


def test_learned_spans_add_and_never_overlap(spark):
    rnd = random.Random(7)
    rows = []
    for k in range(400):
        card = "".join(rnd.choice("0123456789") for _ in range(15))
        card += next(d for d in "0123456789" if _luhn(card + d))
        noise = f" id={rnd.randrange(10 ** 8, 10 ** 9)}x "
        rows.append((k, prose(rnd, 10) + " " + card + " " + prose(rnd, 5) + noise + prose(rnd, 5)))
    docs = frame(spark, [*rows, (900, "pay with 4111111111111112 today"), (901, None)]).drop("base")
    labelled = P.labelled_texts(spark)
    scorer = P.learn(labelled)
    assert scorer is not None
    got = {r.doc_id: r for r in P.with_personal_data(docs, scorer).collect()}
    assert all(a.start >= b.end or a.end <= b.start for r in got.values() for a in r.added for b in r.base)
    assert sum(len(got[k].added) for k in range(400)) <= 4  # the noise stays
    assert [tuple(s) for s in got[900].added] == [("number", 9, 25)]
    assert got[901].base == got[901].added == []
    assert P.learn(labelled.limit(0)) is None

    # each made-up text is judged alike whether it is one of many or alone
    private = ["reach us at (555) 987-6543 daily", "my number 646-555-0199 ok", "Kontakt 040 7654321 bitte", "x 9807915762804490 y", "tel 5559876543"]
    other = ["order 88887777", "parcel 9807915762804490", "on 2022-11-05 we", "in 1999-2005", "total 7654321 in", "build 10.0.22631.2861"]
    for copies in (1, 300):
        asked = spark.createDataFrame([(t,) for t in [*private, *other] for _ in range(copies)], "text string")
        found = P.with_personal_data(asked, scorer).select("text", F.size("added").alias("n")).distinct().collect()
        assert sortable(map(tuple, found)) == sortable([*((t, 1) for t in private), *((t, 0) for t in other)])


def test_redaction(spark):
    df = spark.createDataFrame([("mail é a@b.cd or 1.2.3.4!",), ("none",), (None,)], "text string")
    found = P.with_personal_data(df, None)
    assert [r[0] for r in found.select(P.redacted(found.text, found.base)).collect()] == ["mail é [EMAIL] or [IP]!", "none", None]
