"""Repair of conversations against all possible repairs. The turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from staffline.llm import conversations as conv

SHAPE = re.compile(r"(s?(ua)+)?")


def all_repairs(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and text of the best repair, of all with at most two insertions at any place."""
    best = None
    seen, faults = set(), []
    for role, text in rows:
        said = re.sub(r"[ \t-\r]+$", "", text)
        fault = "must go" if not said or (role, text) in seen else "" if said[-1] in ".!?" else "cut"
        seen.add((role, text))
        faults.append(fault)
    inserted = ["", "u", "a", "ua", "au"]
    for gaps in product(inserted, repeat=len(rows) + 1):
        for edits in product("KuaD", repeat=len(rows)):
            if any(f == "must go" and e != "D" for f, e in zip(faults, edits)):
                continue
            cost, audit, out = 0, "", []
            for i, gap in enumerate(gaps):
                cost, audit = cost + 5 * len(gap), audit + "I" * len(gap)
                out += [({"u": "user", "a": "assistant"}[g], "") for g in gap]
                if i < len(rows):
                    edit = edits[i]
                    cost += {"K": 0, "D": 2}.get(edit, 1) + (5 if faults[i] == "cut" and edit != "D" else 0)
                    audit += edit if edit in "KD" else "R"
                    if edit != "D":
                        out.append(({"K": rows[i][0], "u": "user", "a": "assistant"}[edit], rows[i][1]))
            if SHAPE.fullmatch("".join(role[:1] or "-" for role, _ in out)):
                best = min(best or (99, "", ""), (cost, audit, "\n".join(f"{r}:{t}" for r, t in out)))
    return best


def made_up(rng: random.Random, size: int) -> list[tuple[str, str]]:
    roles = ["user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No?", "cut off", " \n", "", "Good! ", "Être là.", "so"]
    return [(rng.choices(roles, [6, 6, 2, 1, 1])[0], rng.choice(texts)) for _ in range(size)]


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(3)
    return {i: made_up(rng, i % 4) for i in range(60)}


def test_cheapest_repair_of_all(spark, talks):
    # an added column that the repair doesn't know, turns from null on, rows in any order
    rows = [(i, n or None, role, text, 0) for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    rows += [(None, 1, "user", "Nobody's.", 0)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    got = {r.conv_id: r for r in conv.repair_report(frame).collect()}
    assert set(got) == {i for i, talk in talks.items() if talk}
    for i, row in got.items():
        cost, audit, text = all_repairs(talks[i])
        assert (row.cost, row.audit) == (cost, audit), talks[i]
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest(), talks[i]


def test_counts_and_repeated_turns(spark):
    rows = [(1, 1, "user", "a."), (1, 1, "user", "a."), (1, 5, "assistant", "b"), (1, 7, "assistant", None), (2, None, None, "x" * 100_000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conv.audit(frame).collect()}
    assert tuple(got[1]) == (1, 4, 1, 1, 1, 2, 8, "DDDD")
    assert tuple(got[2]) == (2, 0, 0, 0, 1, 0, 2, "D")
    assert conv.repair_report(frame.limit(0)).count() == 0


def test_long_conversation_costs_the_same_in_halves():
    rng = random.Random(8)
    kinds = "".join(rng.choices("suaoSUAOx", [1, 9, 9, 1, 1, 2, 2, 1, 2], k=20_000))
    costs = {conv.NOBODY: 0}
    for kind in kinds:
        reached: dict[int, int] = {}
        for state, cost in costs.items():
            for after, more, _ in conv.moves(kind, state):
                reached[after] = min(reached.get(after, cost + more), cost + more)
        costs = reached
    cheapest = min(costs[s] + conv.price(added, "") for s, added in conv.ENDS.items() if s in costs)
    assert conv.price(conv.cheapest_edits(kinds), kinds) == cheapest
