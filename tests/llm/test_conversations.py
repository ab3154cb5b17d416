"""Conversation repairs against a search of all edits."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from strata.llm import conversations
from tests.llm.rows import sortable

SPACE = " \t\n\x0b\x0c\r"


def _made_up(rnd):
    """Invented chat turns with missing, repeated, empty and cut off texts and odd roles."""
    rows = []
    for conv in [*range(150), None]:
        for turn in range(rnd.choice([1, 2, 3, 4, 6])):
            role = rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", None]) if rnd.random() < 0.5 else ["user", "assistant"][turn % 2]
            text = rnd.choice(["Yes.", "Why?", "No", "So it is! \n", "", " \t", None, "Once more.", "What. now"])
            rows += [(conv, rnd.choice([turn + 3 * (turn > 2), None]) if rnd.random() < 0.1 else turn, role, text)] * rnd.choice([1, 1, 1, 1, 2, 3])
    return rows


def _expected(rows):
    """The report of one conversation, from every sequence of edits that costs no more than deleting everything."""
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    best = []

    def extend(at, cost, audit, done):
        roles = "".join(r[:1] or "-" for r, _ in done)
        if cost > 2 * len(rows) or not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best.append((cost, audit, done))
        for role in ("user", "assistant"):
            extend(at, cost + 5, audit + "I", [*done, (role, "")])
        if at < len(rows):
            _, role, text = rows[at]
            extend(at + 1, cost + 2, audit + "D", done)
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                extend(at + 1, cost + more, audit + "K", [*done, (role, text)])
                for new in ("user", "assistant"):
                    extend(at + 1, cost + more + 1, audit + "R", [*done, (new, text)])

    extend(0, 0, "", [])
    cost, audit, done = min(best)
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows[:-1], rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest())


@pytest.mark.parametrize("part_turns", [1000, 2])
def test_repairs_are_the_cheapest(spark, part_turns):
    rows = _made_up(random.Random(5))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumns({c: F.lit(1) for c in ("part", "print", "place", "audit")})
    got = conversations.repair_report(table.repartition(5), part_turns).collect()
    expected = [(conv, *_expected(list(turns))) for conv, turns in groupby(rows, lambda r: r[0])]
    assert sortable(map(tuple, got)) == sortable(expected)
    assert conversations.repair_report(table.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_in_parts(spark):
    # made-up turns: an assistant's turn is missing in the middle, and one turn is repeated very often
    rows = [(1, k, ["user", "assistant"][k % 2], f"Turn {k}.") for k in range(4000) if k != 2001] + [(1, 77, "assistant", "Turn 77.")] * 3000
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for most in (100, 10_000):
        got = conversations.repair_report(table, most).first()
        assert (got.gaps, got.duplicate, got.illegal, got.cost) == (1, 3000, 3001, 6002)
        assert got.audit == "K" * 78 + "D" * 3000 + "K" * 1922 + "D" + "K" * 1998
    plan = conversations.plan_repairs(table, 100)
    turns = [r.role for r in conversations.repaired_turns(table, plan).orderBy("part", "place").collect()]
    assert plan.count() >= 40 and turns == ["user", "assistant"] * (len(turns) // 2)
