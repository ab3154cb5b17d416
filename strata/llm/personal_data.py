"""Personal data in texts: exact format rules, and a boosted-tree model for what they miss.

Everything here is a column expression; texts never leave the JVM.

* The *base* finds e-mail addresses, IPv4 addresses, payment cards (Luhn) and
  international phone numbers by format. These spans always count.
* *Generators* with high recall propose further spans: anything around an `@` and
  any longer group of digits, whatever its separators. Gradient-boosted trees,
  learned on the labelled proposals below, score each one by its format and by
  the words before it, so a card with a mistyped digit or a phone number without
  its country code is told from an order number, a date or a version, however
  common either is in a corpus. A proposal that overlaps no base span is added if
  its score passes a threshold that was calibrated on held-out labels.

The trees become one nested CASE expression, so scoring needs no join and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: One match per maximal run. A start inside a run that has already failed is not tried again, so long runs cost linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be worth trying.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
PROPOSALS = {
    "contact": r"(?:(?<!\S)|\G)[^\s@]++@[^\s@]++",
    "number": r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,24}+",
}
#: Words before a proposal that say what it is, by the start of the word.
CUES = {
    "phone_word": "phone|tel|tél|call|fax|mobil|móvil|cell|handy|ruf|anruf|appel|llam|whatsapp|sms|text me|dial|ring",
    "card_word": "card|credit|debit|visa|master|amex|karte|kreditk|carte|tarjeta|pay|paid|zahl|pagar",
    "thing_word": "order|invoice|id|isbn|issn|ref|version|v|build|release|ticket|serial|track|parcel|item|article|artikel|sku|part|case|bestell|rechnung|"
                  "sendung|commande|facture|colis|pedido|factura|envío|token|key|hash|timestamp|doi|patent|batch|number of|population",
}
FEATURES = ("is_contact", "length", "digits", "groups", "first", "last", "longest", "dots", "zero", "year", "bracket", "letters", "mailbox",
            "joined_before", "joined_after", "after_sign", *CUES)
#: Labelled proposals, all made up: 1 for personal data, then surroundings with `_` for the proposal, then proposals. Each stands in each surrounding.
LABELLED = """
1 | _; and then _ was; Lyon, _ from; | _ |; de la _ le; write to: _ today | (555) 123-4567; (212) 555-0187; 555-123-4567; 415-555-0132; 212 555 0187; 303.555.0119
1 | _; and then _ was; Lyon, _ from; | _ |; und der _ ist | 030 1234567; 0171 2345678; 0171-5550123; 01 23 45 67 89; 06.12.34.56.78; 020 7946 0018; (030) 901820; 0221-4710815
1 | phone: _; call _ now; Tel. _; fax _; my mobile is _; Telefon _; appelez le _; llame al _; Handy: _ | 5551234567; 555-0142; 912 345 678; 01712345678; 0612345678; 4155550132; 555 0142; (555) 123-4567; 030 1234567; 612345678; 2125550187
1 | _; and then _ was; Lyon, _ from; | _ |; de la _ le; the "_" there | 4111111111111112; 9807915762804490; 5500 0000 0000 0005; 4242-4242-4242-4241; 7536784127813051; 3782 822463 10006; 6011 0009 9013 9425
1 | card _; pay with _ today; Visa: _; Kreditkarte _; carte no _; tarjeta _ | 4111111111111112; 4242 4242 4242 4241; 378282246310006; 5105-1051-0510-5101; 3782 822463 10006; 30569309025905
1 | _; write to _ today; mail: _; Kontakt: _ | anna.schmidt@gmail; j.doe@yahoo,com; maria_lopez@hotmail; peter.m@outlook; jean.dupont@mail; k.weber@gmailcom
0 | order _; order number: _; invoice #_; tracking id _; ref. _; ticket _; Bestellung _; Rechnung Nr. _; commande _; pedido _; id=_; serial _; item no. _ | 12345678; 5551234567; 4111111111111112; 9807915762804490; 100-200-3000; 2024 000 1234; 0012345678; 7000123; 555-123-4567; 4006381333931; 1029 3847 5610 2938
0 | version _; build _; release _; _; since _ came; v_ | 1.2.3.4.5.6.7; 10.0.19041.1234; 2.10.3.20240; 300.1.1.1; 115.0.5790.171; 4.18.0.305.19; 1.10.2024.3; 999.12.1.400
0 | _; on _ we; am _ in; from _ to; | _ |; call on _ again | 2024-01-15; 15.01.2024; 01-15-2024; 1998-2004; 20240115; 2023-12-31 23; 31.12.1999; 1914 - 1918; 2019.06.30; 15-03-1987
0 | _; about _ people; total _ in; cost $_ in; | _ |; with _ pages | 1234567; 12345678; 123456789; 1.234.567; 12.345.678; 1 234 567; 23 456 789; 1234567890; 1700000000; 1700000000000; 12345678901; 1000000.00; 1.234.567.890
0 | _; ISBN _; see _ for; the values _ are; at _ north | 978-3-16-148410-0; 9783161484100; 0-306-40615-2; 12 15 18 21 24; 42 7.5 42 42; 1 2 3 4 5 6 7 8; 48.8566 2.3522; 3.14159265; 0.12345678; 1 10 100 1000; 123456789012345678; 1234567890123456789
0 | a_b; token = "f_c; x_; _ab; sha_e9; é_é; key_z | 1234567; 61025387; 681094887; 5551234567; 4111111111111112; 98079157628; 030 1234567; 400525127; 21006002991709
0 | _; run _ now; use _ here; see: _ | react@18; npm@latest; checkout@v4; 3@5; root@server; x@y; git@host:repo; user@localhost; param@; a@b; 12@$5; @@@@; lodash@^4
"""


def _matches(text: Column, pattern: str, hint: str = "") -> Column:
    """Every match with its place: `start, end` in characters, the match, and the text around it.

    Only a text that contains `hint` is searched.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"), F.slice(gaps, 2, F.size(found)).alias("next"))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,match:string,before:string,after:string>>")

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"),
                        F.right(pair["gap"], F.lit(24)).alias("before"), F.left(pair["next"], F.lit(4)).alias("after"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    placed = F.aggregate(pairs, F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans")), place, lambda done: done["spans"])
    return F.when(F.contains(text, F.lit(hint)) & F.regexp_like(text, F.lit(pattern)), placed).otherwise(empty)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The checksum of payment cards: every second digit from the right counts double, as the sum of its digits."""
    return F.call_function("luhn_check", digits)


def _valid(kind: str) -> Callable[[Column], Column]:
    """The check that a match of this kind must pass."""
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["match"].rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
        "card": lambda s: _luhn(_digits(s["match"])),
        "phone": lambda s: F.length(_digits(s["match"])).between(8, 15),
    }[kind]


def _named(kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Add `base`: the spans that the format rules find, by kind and start. A null text has none."""
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumns({f"_{k}": F.filter(
        _matches(text, PATTERNS[k], HINTS[k]),
        _valid(k)) for k in KINDS})
    spans = [F.transform(f"_{k}", _named(k)) for k in KINDS]
    return found.withColumn("base", F.concat(*spans)).drop(*(f"_{k}" for k in KINDS))


def with_proposals(docs: DataFrame) -> DataFrame:
    """Add `proposals` to documents with `base`: spans of the high-recall generators, with features and `known`.

    `known` says whether a proposal overlaps a span of the base.
    """
    text = F.coalesce("text", F.lit(""))
    raw = docs.withColumns({f"_{g}": _matches(text, p, "@" if g == "contact" else "") for g, p in PROPOSALS.items()})

    def described(g: str, s: Column) -> Column:
        m, flag = s["match"], lambda c: c.cast("double")
        sizes = F.transform(F.regexp_extract_all(m, F.lit("[0-9]+"), F.lit(0)), F.length)
        values = (F.lit(float(g == "contact")), flag(F.length(m)), flag(F.length(_digits(m))), flag(F.size(sizes)),
                  F.coalesce(flag(F.get(sizes, F.lit(0))), F.lit(0.0)), F.coalesce(flag(F.get(sizes, F.size(sizes) - 1)), F.lit(0.0)),
                  F.coalesce(flag(F.array_max(sizes)), F.lit(0.0)), flag(F.regexp_count(m, F.lit(r"\."))), flag(m.rlike(r"^\(?0[1-9]")),
                  flag(m.rlike(r"(?<![0-9])(?:1[5-9]|20)[0-9]{2}(?![0-9])")), flag(F.contains(m, F.lit("("))),
                  flag(F.regexp_count(m, F.lit("[A-Za-z]"))), flag(m.rlike(r"(?i)@(?:[a-z]*mail|yahoo|outlook|icloud|gmx|web|aol|proton)")),
                  flag(s["before"].rlike(r"[\p{L}\p{N}_]$")), flag(s["after"].rlike(r"^[\p{L}\p{N}_]")), flag(s["before"].rlike(r"[=:#\"'$/]\s*$")),
                  *(flag(s["before"].rlike(rf"(?i)(?<!\p{{L}})(?:{words})")) for words in CUES.values()))
        return F.struct(F.lit(g).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        *(v.alias(n) for v, n in zip(values, FEATURES, strict=True)),
                        F.exists("base", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"])).alias("known"))

    def describe(g: str) -> Callable[[Column], Column]:
        return lambda s: described(g, s)

    return raw.withColumn("proposals", F.concat(*(
        F.transform(f"_{g}", describe(g)) for g in PROPOSALS))
    ).drop(*(f"_{g}" for g in PROPOSALS))


@dataclass
class Scorer:
    """Boosted trees as text, their weights, and the score from which a proposal counts."""

    trees: list[str]
    weights: list[float]
    threshold: float

    def score(self, proposal: Column) -> Column:
        margin = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            margin = margin + weight * _tree(iter(tree.splitlines()[1:]), proposal)
        return 1 / (1 + F.exp(-2 * margin))


def _tree(lines, proposal: Column) -> Column:
    """One regression tree, printed by Spark in depth-first order, as a CASE expression."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, proposal)
    next(lines)  # Else
    return F.when(proposal[FEATURES[int(feature)]] <= float(bound), low).otherwise(_tree(lines, proposal))


def labelled_texts(spark: SparkSession) -> DataFrame:
    """The labelled proposals in their surroundings: `text, private`."""
    rows = []
    for line in LABELLED.strip().splitlines():
        label, rest = line.split(" | ", 1)
        around, proposals = rest.rsplit(" | ", 1)
        rows += [(a.strip().replace("_", p.strip(), 1), label == "1") for a in around.split(";") for p in proposals.split(";")]
    return spark.createDataFrame(rows, "text string, private boolean")


def learn(labelled: DataFrame, precision: float = 0.99) -> Scorer | None:
    """Fit the trees on the proposals in `text, private` rows, such as those of `labelled_texts`.

    `private` says whether what is proposed in a text is personal data. One text in
    five is held out, and the threshold is the lowest score above which `precision`
    of the held-out proposals are. Returns None, so that nothing is added, if there
    are no examples of both sorts or no score is that precise.
    """
    examples = with_proposals(with_base_spans(labelled.coalesce(1))).select("text", "private", F.inline("proposals")).where("NOT known")
    examples = examples.select("*", F.col("private").cast("double").alias("label"),
                               (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held")).checkpoint(eager=True)
    if examples.where("NOT held").select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples.where("NOT held"))
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7).fit(rows.select("features", "label"))
    scorer = Scorer([t.toDebugString for t in model.trees], list(model.treeWeights), 2.0)
    one = F.struct(*FEATURES)
    levels = (examples.where("held").select("label", F.floor(scorer.score(one) * 1000).alias("level"))
              .groupBy("level").agg(F.sum("label"), F.count(F.lit(1))).orderBy(F.desc("level")).collect())  # 1001 rows at most
    good = total = 0
    for level, right, n in levels:
        good, total = good + right, total + n
        if good >= precision * total:
            scorer.threshold = level / 1000
    return scorer if scorer.threshold <= 1 else None


def with_personal_data(docs: DataFrame, scorer: Scorer | None) -> DataFrame:
    """Add `base` and `added`, both arrays of `kind, start, end` in characters with the end excluded, to documents with a `text`.

    All other columns stay as they are. A null or empty text has no spans. Added
    spans bear their generator's name (`contact` or `number`) as kind and overlap no base span.
    """
    found = with_base_spans(docs)
    if scorer is None:
        return found.withColumn("added", F.filter("base", lambda s: F.lit(False)))
    added = F.filter("proposals", lambda p: ~p["known"] & (scorer.score(p) >= scorer.threshold))
    return with_proposals(found).withColumn("added", F.transform(added, lambda p: F.struct(p["kind"], p["start"], p["end"]))).drop("proposals")


def count_of(spans: str, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def as_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first names the whole stretch."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        piece = F.when(s["start"] >= done["at"], F.array(F.concat(kept, F.lit("["), F.upper(s["kind"]), F.lit("]")))).otherwise(
            F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], piece).alias("parts"))

    rest = F.aggregate(ordered, begin, step, lambda d: F.concat(
        F.array_join(d["parts"], ""), F.substring(text, (d["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
