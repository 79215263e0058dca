"""Repairs conversations whose turns were lost, repeated, cut or given to the wrong speaker.

A repaired conversation has the roles ``system? (user assistant)+`` or no turn at all.
Each row is kept, given the other speaker or deleted, and empty turns may be added; of
the cheapest ways, the one whose edits come first in the alphabet counts.

What may follow depends only on who spoke last: nobody, the system, the user or the
assistant. So a conversation is split in the middle, the costs of reaching each of the
four states from the front meet those of leaving it towards the end, and both halves are
solved alike (Hirschberg's method). Beside its edits, that keeps four costs at a time,
however long the conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.session import materialize

SPACES = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}

# who spoke last, and whom the next turn then belongs to
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = "uuau"
#: Costs of closing a conversation: an open question gets an empty answer.
ENDS = {NOBODY: "", USER: INSERT, ASSISTANT: ""}
#: From any state the conversation can go on like from any other at a lower price than this.
HOPELESS = 20

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, position long, role string, text string"


@cache
def moves(kind: str, state: int) -> list[tuple[int, int, str]]:
    """All ways to deal with a row: the state after it, the cost and the edits.

    ``kind`` is the first letter of the row's role (``o`` for other roles), a capital if its text
    is cut off, or ``x`` if it must go. More than one insertion before a row never pays.
    """
    found = []
    for edits, before in (("", state), (INSERT, AFTER[NEXT[state]])):
        options = [(before, DELETE)]
        if kind != "x":
            options.append((AFTER[NEXT[before]], REROLE))
            if kind.lower() == NEXT[before] or (kind.lower(), before) == ("s", NOBODY):
                options.append((AFTER[kind.lower()], KEEP))
        found += [(after, price(edits + edit, kind), edits + edit) for after, edit in options]
    return found


def price(edits: str, kinds: str) -> int:
    """What ``edits`` cost on rows of these ``kinds``."""
    on_rows = zip(edits.replace(INSERT, ""), kinds)
    return sum(COSTS[e] for e in edits) + TRUNCATED_COST * sum(k.isupper() and e != DELETE for e, k in on_rows)


# A vector holds for each state the cost above the lowest one and the rank of the edits that lead
# there, or None. The edits to two states are never equal, nor is one the start of the other.
Vector = tuple[tuple[int, int] | None, ...]


def _vector(costs: dict[int, int], ranks: dict[int, int]) -> Vector:
    low = min(costs.values())
    return tuple((costs[s] - low, ranks[s]) if s in costs and costs[s] - low < HOPELESS else None for s in range(4))


def only(state: int) -> Vector:
    return _vector({state: 0}, {state: 0})


@cache
def forward(vector: Vector, kind: str) -> Vector:
    """Costs and ranks of the states after one more row at the end."""
    best: dict[int, tuple[int, int, str]] = {}
    for state, reached in enumerate(vector):
        for after, cost, edits in moves(kind, state) if reached else ():
            way = (reached[0] + cost, reached[1], edits)
            best[after] = min(best.get(after, way), way)
    order = sorted(best, key=lambda s: best[s][1:])
    return _vector({s: way[0] for s, way in best.items()}, {s: order.index(s) for s in best})


@cache
def backward(vector: Vector, kind: str) -> Vector:
    """Costs of reaching the end from the states before one more row at the start."""
    costs = {}
    for state in range(4):
        onward = [cost + vector[after][0] for after, cost, _ in moves(kind, state) if vector[after]]
        if onward:
            costs[state] = min(onward)
    return _vector(costs, dict.fromkeys(costs, 0))


def between(kinds: str, first: int, last: int, start: int, end: int) -> str:
    """The cheapest edits of rows ``first`` to ``last`` (exclusive) that lead from one state to another."""
    if last - first == 1:
        return min((cost, edits) for after, cost, edits in moves(kinds[first], start) if after == end)[1]
    middle = (first + last) // 2
    front, back = only(start), only(end)
    for i in range(first, middle):
        front = forward(front, kinds[i])
    for i in range(last - 1, middle - 1, -1):
        back = backward(back, kinds[i])
    crossing = min((f[0] + b[0], f[1], s) for s, (f, b) in enumerate(zip(front, back)) if f and b)[2]
    return between(kinds, first, middle, start, crossing) + between(kinds, middle, last, crossing, end)


def cheapest_edits(kinds: str) -> str:
    """The edits that repair a conversation of rows of these ``kinds``."""
    if not kinds:
        return ""
    reached = only(NOBODY)
    for kind in kinds:
        reached = forward(reached, kind)
    end = min((reached[s][0] + price(added, ""), reached[s][1], s) for s, added in ENDS.items() if reached[s])[2]
    return between(kinds, 0, len(kinds), NOBODY, end) + ENDS[end]


def in_order(rows: DataFrame) -> DataFrame:
    """Each row's place in its conversation: by turn (nulls first), then role and text. Null texts and roles are empty."""
    known = rows.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return known.repartition("conv_id").withColumn("position", F.row_number().over(order))


def with_faults(ordered: DataFrame) -> DataFrame:
    """Each row's first fault, whether its role may follow the one before, and the turns missing before it."""
    by_place = Window.partitionBy("conv_id").orderBy("position")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    said = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(by_place), initial)
    fault = (
        F.when(said == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.substring(said, -1, 1).isin(*".!?"), "truncated").otherwise("")
    )
    gap = F.greatest(F.col("turn") - F.lag("turn").over(by_place) - 1, F.lit(0))
    return ordered.select(
        "conv_id", "position", fault.alias("fault"), F.when(initial.isin(*"sua"), initial).otherwise("o").alias("initial"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"), F.coalesce(gap, F.lit(0)).alias("gap"),
    )


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for each conversation, whose rows come together; only a letter a row is held."""
    names = [field.split()[0] for field in REPORT.split(", ")]
    faults = ["blank", "duplicate", "truncated"]
    current, counts, kinds = None, {}, bytearray()

    def report() -> dict:
        text = kinds.decode()
        edits = cheapest_edits(text)
        return {"conv_id": current, **counts, "cost": price(edits, text), "audit": edits}

    for batch in batches:
        done = []
        for conv_id, fault, initial, illegal, gap in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "fault", "initial", "illegal", "gap"))):
            if conv_id != current:
                if current is not None:
                    done.append(report())
                current, counts, kinds = conv_id, dict.fromkeys(["gaps", *faults, "illegal"], 0), bytearray()
            if fault:
                counts[fault] += 1
            counts["gaps"] += gap
            counts["illegal"] += illegal
            kinds += b"x" if fault in faults[:2] else (initial.upper() if fault else initial).encode()
        yield pa.RecordBatch.from_pylist(done, REPORT_TYPES)
    if current is not None:
        yield pa.RecordBatch.from_pylist([report()], REPORT_TYPES)


REPORT_TYPES = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (f.split() for f in REPORT.split(", "))])


def audit(rows: DataFrame) -> DataFrame:
    """Faults, cheapest edits and their cost for each conversation of ``rows`` (``conv_id, turn, role, text``).

    Rows without a ``conv_id`` are left out; other columns don't matter. A conversation may be of any
    length: its rows pass one by one, and a letter of each is kept, as in the ``audit`` that results.
    """
    faults = with_faults(in_order(rows)).sortWithinPartitions("conv_id", "position")
    return faults.mapInArrow(_reports, REPORT)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits, at, place, last = "", 0, 0, ""
    for batch in batches:
        out = []
        for conv_id, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
            if audit is not None:
                edits, at, place, last = audit, 0, 0, ""
            taken = False
            # the row's own edit with the insertions before it; after the last row, those that follow too
            while at < len(edits) and (not taken or edits[at:] == INSERT):
                edit, at = edits[at], at + 1
                taken = taken or edit != INSERT
                if edit != DELETE:
                    new = role if edit == KEEP else ROLES["a" if last == "u" else "u"]
                    out.append((conv_id, place, new, "" if edit == INSERT else text))
                    place, last = place + 1, new[:1]
        columns = zip(*out) if out else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "position", "role", "text"])


def repair(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns (``conv_id, position, role, text``), those of a conversation together and in order.

    ``audits`` is what :func:`audit` says of the same rows. Its edits go with a conversation's first row only.
    """
    edits = audits.select("conv_id", "audit")
    joined = in_order(rows).join(edits, "conv_id").withColumn("audit", F.when(F.col("position") == 1, F.col("audit")))
    return joined.sortWithinPartitions("conv_id", "position").mapInArrow(_repaired, TURNS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, sha256()
    names = ["conv_id", "repaired_sha256"]
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != current:
                if current is not None:
                    done.append({"conv_id": current, "repaired_sha256": digest.hexdigest()})
                current, digest = conv_id, sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(done, pa.schema([(names[0], pa.int64()), (names[1], pa.string())]))
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names)


def repair_report(rows: DataFrame) -> DataFrame:
    """What :func:`audit` says of each conversation, and the SHA-256 of its repaired ``role:text`` lines."""
    audits = materialize(audit(rows))
    digests = repair(rows, audits).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    return audits.join(digests, "conv_id", "left").fillna(sha256().hexdigest(), ["repaired_sha256"])
