"""Repair the structure of conversations: the cheapest edits after which roles alternate properly.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Turns can be kept, given another role or deleted,
and empty turns inserted, each at a price. The best repair is the lightest
derivation of a weighted deduction system, found with Knuth's agenda: an item says
that so many turns are settled and which role came last, an edit deduces an item
from another, and the lightest item on the agenda is final when it is popped.

An item weighs its cost first, then the turns it settles, then its audit: the
initials of its edits. An edit that costs nothing settles a turn, so no deduction is
lighter than what it comes from, and audits of one cost for the same turns are never
prefixes of each other, so longer ones stay in order. That is all the agenda needs.

Conversations of any length are cut into parts. A part is derived from every role
that could come before it, and the parts of a conversation are then linked by a
second, much smaller derivation. Texts travel as prints until the repair is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import StructField, StructType

from strata.llm.groups import by_group

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What a conversation looks like so far, by its last role; the goal is reached from a start or after an assistant.
START, SYSTEM, USER, ASSISTANT, GOAL = range(5)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The only role that a changed or inserted turn can have in each state, and the state it leads to.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: Inserted turns that close a conversation.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
LEGAL = frozenset(("su", "ua", "au"))
SPACE = r"\x20\x09-\x0D"
DIGEST_OF_NOTHING = hashlib.sha256().hexdigest()

TOTALS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
#: A part of a conversation: its turns, the ways through them, and what the totals need.
PART = pa.schema([
    ("part", pa.int64()),
    ("steps", pa.list_(pa.struct([("turn", pa.int64()), ("print", pa.string()), ("role", pa.string()), ("copies", pa.int64())]))),
    ("paths", pa.list_(pa.struct([("before", pa.int64()), ("after", pa.int64()), ("cost", pa.int64()), ("rank", pa.int64()), ("audit", pa.string())]))),
    *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "copies", "low", "high", "turns")), ("first", pa.string()), ("last", pa.string())])
WAY = pa.schema([*((c, pa.int64()) for c in ("part", "before", "rank")), ("closing", pa.string()), *((c, pa.int64()) for c in TOTALS)])
REPAIRED = pa.schema([
    ("part", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("turn", pa.int64()), ("print", pa.string())]))),
    *((c, pa.int64()) for c in TOTALS)])
DIGEST = pa.schema([("repaired_sha256", pa.string())])

#: For each state, edits that settle a turn: the state after it, the cost and the audit.
Edits = dict[int, list[tuple[int, int, str]]]


def lightest(turns: Sequence[Edits], begin: int, insert: bool = True, goal: int | None = None) -> dict[int, tuple[int, str]]:
    """The lightest way from a state over all turns to each state after them, as (cost, audit); only to the goal if there is one."""
    agenda, final = [(0, 0, "", begin)], {}
    while agenda:
        cost, settled, audit, state = heappop(agenda)
        if (settled, state) in final:
            continue
        final[settled, state] = cost, audit
        if settled == len(turns):
            if state == goal:
                break
            continue
        for after, more, initials in turns[settled].get(state, ()):
            heappush(agenda, (cost + more, settled + 1, audit + initials, after))
        if insert:
            heappush(agenda, (cost + INSERT, settled, audit + "I", NEXT[state][1]))
    return {state: found for (settled, state), found in final.items() if settled == len(turns)}


@lru_cache(maxsize=None)
def edits(kind: str) -> Edits:
    """The edits of a turn of a kind: its role's initial, in upper case if its text is cut off, or `-` if it has to go."""
    found: Edits = {state: [(state, DELETE, "D")] for state in NEXT}
    if kind != "-":
        cut = TRUNCATED if kind.isupper() or kind == "!" else 0
        for state, (_, after) in NEXT.items():
            found[state].append((after, REROLE + cut, "R"))
            if (state, kind.lower()) in AFTER:
                found[state].append((AFTER[state, kind.lower()], cut, "K"))
    return found


@lru_cache(maxsize=50_000)
def ways(kinds: str, anywhere: bool) -> list[dict]:
    """The lightest ways through turns of these kinds, from the start of a conversation or from anywhere in it.

    All end with the edit of a turn, so none is a prefix of another and their ranks can stand for them.
    """
    turns = [edits(k) for k in kinds]
    found = [(begin, after, *way) for begin in (NEXT if anywhere else (START,)) for after, way in lightest(turns, begin).items()]
    ranks = {audit: k for k, audit in enumerate(sorted({w[3] for w in found}))}
    return [{"before": b, "after": a, "cost": cost, "rank": ranks[audit], "audit": audit} for b, a, cost, audit in found]


def _parts(most: int):
    """Cut sorted turns into parts of one conversation with at most so many different turns, and derive the ways through each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], batch.to_pylist()
            for conv_id, turns in groupby(rows, lambda r: r["conv_id"]):
                turns = list(turns)
                for a in range(0, len(turns), most):
                    some = turns[a:a + most]
                    known = [r["turn"] for r in some if r["turn"] is not None]
                    initials = [r["role"][:1] for r in some]
                    copies = sum(r["copies"] - 1 for r in some)
                    blank = sum(r["copies"] for r in some if r["blank"])
                    found.append({
                        "conv_id": conv_id,
                        "part": some[0]["place"], "steps": [{k: r[k] for k in ("turn", "print", "role", "copies")} for r in some],
                        "paths": ways("".join(r["kind"] for r in some), a > 0 or turns[0] is rows[0]),
                        "blank": blank, "duplicate": sum(r["copies"] - (not r["repeated"]) for r in some if not r["blank"]),
                        "truncated": sum(r["kind"].isupper() or r["kind"] == "!" for r in some),
                        "illegal": copies + sum(x + y not in LEGAL for x, y in zip(initials[:-1], initials[1:], strict=True)), "copies": copies,
                        "low": min(known, default=None), "high": max(known, default=None), "turns": len(set(known)), "first": initials[0], "last": initials[-1]})
            yield from pa.Table.from_pylist(found, with_id(PART, batch.schema.field("conv_id").type)).to_batches()
    return run


def with_id(schema: pa.Schema, kind: pa.DataType) -> pa.Schema:
    return schema.insert(0, pa.field("conv_id", kind))


def _several(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 5000)):
        yield from pa.Table.from_pylist(some, schema).to_batches()


def _one_after_another(batches: Iterable[pa.RecordBatch], *key: str) -> Iterator[Iterator[dict]]:
    """The rows of each group of sorted batches."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (group for _, group in groupby(rows, lambda r: [r[k] for k in key]))


def link(parts: list[dict]) -> list[dict]:
    """The lightest way through all parts of a conversation: the way taken in each, and the totals with the last one."""
    steps: list[Edits] = []
    for part in parts:
        steps.append({})
        for way in part["paths"]:
            steps[-1].setdefault(way["before"], []).append((way["after"], way["cost"], chr(way["rank"])))
    steps.append({state: [(GOAL, INSERT * len(closing), "")] for state, closing in CLOSING.items()})
    cost, ranks = lightest(steps, START, insert=False, goal=GOAL)[GOAL]
    state, taken = START, []
    for part, rank in zip(parts, ranks, strict=True):
        taken.append({"part": part["part"], "before": state, "rank": ord(rank), "closing": ""})
        state = next(w["after"] for w in part["paths"] if (w["before"], w["rank"]) == (state, ord(rank)))
    total = {k: sum(p[k] for p in parts) for k in ("blank", "duplicate", "truncated", "illegal")}
    total["illegal"] += sum(a["last"] + b["first"] not in LEGAL for a, b in zip(parts[:-1], parts[1:], strict=True))
    dated = [p for p in parts if p["turns"]]
    shared = sum(a["high"] == b["low"] for a, b in zip(dated[:-1], dated[1:], strict=True))
    total["gaps"] = dated[-1]["high"] - dated[0]["low"] + 1 - sum(p["turns"] for p in dated) + shared if dated else 0
    taken[-1] |= {"closing": CLOSING[state], "cost": cost + DELETE * sum(p["copies"] for p in parts), **total}
    return taken


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _several((way for parts in _one_after_another(batches, "conv_id") for way in link(list(parts))), WAY)


def apply_edits(steps: list[dict], audit: str, state: int) -> tuple[str, list[dict]]:
    """Carry out the edits of a part: the audit with all deleted copies, and the turns that remain."""
    full, turns, at = [], [], iter(steps)
    for edit in audit:
        full.append(edit)
        step = None if edit == "I" else next(at)
        if edit == "K":
            state = AFTER[state, step["role"][:1]]
            turns.append({"role": step["role"], "turn": step["turn"], "print": step["print"]})
        elif edit in "IR":
            role, state = NEXT[state]
            turns.append({"role": role, "turn": step and step["turn"], "print": step and step["print"]})
        if step:
            full.append("D" * (step["copies"] - 1))
    return "".join(full), turns


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = batch.to_pylist()
        for row in found:
            row["audit"], row["turns"] = apply_edits(row["steps"], row["audit"], row["before"])
        yield from pa.Table.from_pylist(found, with_id(REPAIRED, batch.schema.field("conv_id").type)).to_batches()


def plan_repairs(turns: DataFrame, part_turns: int = 1000) -> DataFrame:
    """Find the cheapest repair of each conversation, without its texts.

    Input: `conv_id, turn, role, text`; other columns are ignored. Turns are taken in
    order of `turn`, nulls first, and those of one number by role and text opening. Null
    roles and texts count as empty. A turn is blank if it has no text, a duplicate if its
    role and text came earlier, or else truncated if it ends without one of `.!?`. Blank
    turns and duplicates are always deleted.

    Returns one row per part of a conversation, `conv_id, part, audit, turns` and, with the
    last part alone, `gaps, blank, duplicate, truncated, illegal, cost`; `turns` names what
    remains by turn number and print. A part has at most `part_turns` different turns.
    """
    text, role = F.col("text"), F.col("role")
    facts = _printed(turns).select(
        "conv_id", "turn", "role", "print", F.substring("text", 1, 24).alias("opening"), (~text.rlike(f"[^{SPACE}]")).alias("blank"),
        (~text.rlike(rf"[.!?][{SPACE}]*\z")).alias("cut"))
    facts = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies"))
    said_again = (facts.groupBy(F.col("conv_id").alias("in"), F.col("print").alias("said")).agg(F.min(F.struct("turn")).alias("since"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").drop("n"))
    order = ["conv_id", "turn", "role", "opening", "print"]
    judged = facts.join(said_again, F.col("conv_id").eqNullSafe(F.col("in")) & (F.col("print") == F.col("said")), "left").withColumn(
        "repeated", F.col("since").isNotNull() & ~F.struct("turn").eqNullSafe(F.col("since")))
    initial = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("?")
    kind = F.when(F.col("blank") | F.col("repeated"), "-").when(F.col("cut"), F.translate(F.upper(initial), "?", "!")).otherwise(initial)
    ordered = judged.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", "print", "copies", "blank", "repeated", kind.alias("kind"),
        F.monotonically_increasing_id().alias("place"))
    id_type = turns.schema["conv_id"]
    parts = ordered.mapInArrow(_parts(part_turns), spark_schema(PART, id_type)).checkpoint()

    ranked = F.transform("paths", lambda w: F.struct(w["before"].alias("before"), w["after"].alias("after"), w["cost"].alias("cost"), w["rank"].alias("rank")))
    taken = by_group(parts.drop("steps").withColumn("paths", ranked), "conv_id", order="part").mapInArrow(_link, spark_schema(WAY))
    way = F.filter("paths", lambda w: (w["before"] == F.col("before")) & (w["rank"] == F.col("rank")))[0]["audit"]
    chosen = parts.select("conv_id", "part", "steps", "paths").join(taken, "part").withColumn("audit", F.concat(way, "closing"))
    return chosen.drop("paths", "rank", "closing").mapInArrow(_edited, spark_schema(REPAIRED, id_type)).checkpoint()


def spark_schema(schema: pa.Schema, *before: StructField) -> StructType:
    return StructType([*before, *from_arrow_schema(schema)])


def _printed(turns: DataFrame) -> DataFrame:
    """Turns with a print of role and text; nulls become empty."""
    whole = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return whole.withColumn("print", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns after a repair by `plan_repairs`: `conv_id, part, place, role, text`, in order of part and place."""
    texts = _printed(turns).groupBy("conv_id", "turn", "print").agg(F.first("text").alias("text")).toDF("in", "at", "said", "text")
    remaining = plan.select("conv_id", "part", F.posexplode("turns").alias("place", "new")).select("conv_id", "part", "place", "new.*")
    same = F.col("conv_id").eqNullSafe(F.col("in")) & F.col("turn").eqNullSafe(F.col("at")) & F.col("print").eqNullSafe(F.col("said"))
    return remaining.join(texts, same, "left").select("conv_id", "part", "place", "role", F.coalesce("text", F.lit("")).alias("text"))


def _digest(id_type: pa.DataType):
    """The digest of each conversation's lines, joined by line breaks."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for turns in _one_after_another(batches, "conv_id"):
            first = next(turns)
            digest = hashlib.sha256(first["line"].encode())
            for turn in turns:
                digest.update(b"\n" + turn["line"].encode())
            yield {"conv_id": first["conv_id"], "repaired_sha256": digest.hexdigest()}
    return lambda batches: _several(digests(batches), with_id(DIGEST, id_type))


def repair_report(turns: DataFrame, part_turns: int = 1000) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair, and a digest of the result.

    Takes what `plan_repairs` takes and returns one row per conversation: `conv_id, gaps,
    blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`. `gaps` counts the
    missing turn numbers and `illegal` the neighbours whose roles do not follow each other.
    `audit` has an initial per edit: keep, rerole, delete or insert. The digest is that of
    the lines `role:text`; it is read line by line, so a conversation is never held whole.
    """
    plan = plan_repairs(turns, part_turns)
    pieces = F.array_sort(F.collect_list(F.struct("part", "audit")))
    totals = plan.groupBy("conv_id").agg(*(F.max(c).alias(c) for c in TOTALS), F.array_join(F.transform(pieces, lambda p: p["audit"]), "").alias("audit"))
    lines = repaired_turns(turns, plan).select("conv_id", F.struct("part", "place").alias("place"), F.concat_ws(":", "role", "text").alias("line"))
    id_type = turns.schema["conv_id"]
    digests = by_group(lines, "conv_id", order="place").drop("place").mapInArrow(
        _digest(to_arrow_type(id_type.dataType)), spark_schema(DIGEST, id_type)).withColumnRenamed("conv_id", "id")
    return totals.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.lit(DIGEST_OF_NOTHING)))
