"""Literal day-by-day models of the stateful jobs, in plain Python, for small inputs.

They follow the rules one day at a time, as the daily jobs would, and serve as
the brute-force reference for the one-pass Spark plans.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

COLS = ["emp_id", "designation", "start_date", "end_date", "salary", "status", "processed_date"]


def _key_order(r):
    # salary desc nulls last, processed_date desc, designation asc nulls last, status asc
    sal = r["salary"]
    return (
        sal is None,
        -(sal if sal is not None else 0),
        -r["processed_date"].toordinal(),
        r["designation"] is None,
        r["designation"] or "",
        r["status"],
    )


def _close(history, batch):
    starts = defaultdict(list)
    for r in batch:
        if r["emp_id"] is not None:
            starts[r["emp_id"]].append(r["start_date"])
    for h in history:
        if h["emp_id"] in starts and h["end_date"] is None:
            known = [s for s in starts[h["emp_id"]] if s is not None]
            h["end_date"] = min(known) if known else None
            h["status"] = "INACTIVE"


def _dedupe(history):
    groups = defaultdict(list)
    for h in history:
        groups[(h["emp_id"], h["start_date"], h["end_date"])].append(h)
    return [sorted(g, key=_key_order)[0] for g in groups.values()]


def _delete_as_written(history):
    groups = defaultdict(list)
    for h in history:
        groups[(h["emp_id"], h["start_date"], h["end_date"])].append(h)
    out = []
    for g in groups.values():
        for i, h in enumerate(g):
            full = all(h[c] is not None for c in ("emp_id", "start_date", "end_date", "salary"))
            others = [o for j, o in enumerate(g) if j != i]
            loses = any(o["salary"] is None or o["salary"] >= h["salary"] for o in others) if full else False
            if not loses:
                out.append(h)
    return out


def merge_days(batches, as_written=False, on_day=None):
    """History after each day's batch in order; ``on_day(day, history)`` sees every state."""
    by_day = defaultdict(list)
    for r in batches:
        by_day[r["processed_date"]].append(dict(r))
    history = []
    for day in sorted(by_day):
        batch = by_day[day]
        _close(history, batch)
        history.extend(dict(r) for r in batch)
        history = _delete_as_written(history) if as_written else _dedupe(history)
        if on_day:
            on_day(day, history)
    return history


def upserted_headcount(batches):
    report = {}

    def on_day(day, history):
        counts = defaultdict(int)
        for h in history:
            if h["status"] == "ACTIVE" and h["designation"] is not None:
                counts[h["designation"]] += 1
        report.update(counts)

    merge_days(batches, on_day=on_day)
    return report


def penalty(salary: Decimal, n: int) -> Decimal:
    return (salary * (Decimal("0.9") ** n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def settle_days(day_counts, base_pay, first_day, last_day, rebase=False):
    """Ledger, ladder and terminations after settling each day from ``first_day`` to ``last_day``.

    ``day_counts``: rows (employee_id, day, strike_count, last_strike_at);
    ``base_pay``: employee_id -> Decimal salary.
    """
    counts = defaultdict(list)
    for r in day_counts:
        counts[r["day"]].append(r)
    ledger, ladder, terminated, history = {}, {}, {}, {}
    day = first_day
    while day <= last_day:
        for r in counts.get(day, []):
            e = r["employee_id"]
            if e not in base_pay or e in terminated:
                continue
            row = ledger.setdefault(e, {"count": 0})
            row["count"] += r["strike_count"]
            row["last"] = r["last_strike_at"]
            row["salary"] = base_pay[e]
        # ladder sync and slots, before forgiveness
        for e, row in ledger.items():
            old = ladder.get(e)
            pay = row["salary"]
            if rebase and old is not None:
                pay = (row["salary"] / (Decimal("0.9") ** old["count"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            ladder[e] = {"count": row["count"], "salary": pay}
            ladder[e]["slots"] = [penalty(pay, k) if row["count"] >= k else Decimal(0) for k in range(1, 10)]
        for e, row in ledger.items():
            if (day - row["last"].date()).days == 30 if isinstance(row["last"], dt.datetime) else False:
                ladder[e]["slots"][row["count"] - 1] = None
                row["count"] -= 1
                ladder[e]["count"] = row["count"]
                row["last"] = dt.datetime.combine(day, dt.time())
        for e, row in list(ledger.items()):
            if row["count"] >= 10:
                terminated[e] = day
            if row["count"] == 0 or row["count"] >= 10:
                history[e] = (row["count"], row["last"])
                del ledger[e]
                del ladder[e]
        day += dt.timedelta(days=1)
    return ledger, ladder, terminated, history
