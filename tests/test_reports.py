"""Reports over leave, careers, messages and loads against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staffline.operators import messages as msg
from staffline.plans import checks, history, leave, staff, strikes
from staffline.plans.inputs import table

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_spells_join_leave_over_free_days(spark, root, scale):
    data_dir = f"{root}/{scale}"
    holidays = {r.date for r in staff.clean_holidays(spark, data_dir).where("date is not null").collect()}
    days = defaultdict(set)
    for r in leave.load_leave_supersede(spark, data_dir).where("status = 'ACTIVE' and emp_id is not null").collect():
        days[r.emp_id].add(r.date)
    free = lambda d: d.weekday() > 4 or d in holidays
    expected = set()
    for person, taken in days.items():
        spell = []
        for day in [*sorted(taken), None]:
            gap = spell and day and [spell[-1] + dt.timedelta(n) for n in range(1, (day - spell[-1]).days)]
            if spell and (day is None or not all(map(free, gap))):
                expected.add((person, spell[0], spell[-1], len(spell), sum(not free(d) for d in spell)))
                spell = []
            spell.append(day)
    assert {tuple(r) for r in leave.leave_spells(spark, data_dir).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_moves_between_roles(spark, root, scale):
    held = defaultdict(dict)
    for r in history.merge_periods(spark, f"{root}/{scale}").dropna(subset=["emp_id", "start_date", "designation"]).collect():
        entry = (r.salary is None, -(r.salary or 0), r.designation.strip(" ").lower(), r.salary)
        held[r.emp_id][r.start_date] = min(held[r.emp_id].get(r.start_date, entry), entry, key=lambda e: e[:3])
    moves = defaultdict(list)
    for person, roles in held.items():
        ordered = [roles[d][2:] for d in sorted(roles)]
        for (old, paid), (new, pay) in zip(ordered, ordered[1:]):
            if old != new:
                moves[old, new].append((person, float(pay) / float(paid) - 1 if pay is not None and paid and paid > 0 else None))
    got = {(r.from_designation, r.to_designation): r for r in history.career_moves(spark, f"{root}/{scale}").collect()}
    assert set(got) == set(moves)
    for key, made in moves.items():
        rises = [rise for _, rise in made if rise is not None]
        assert (got[key].moves, got[key].people) == (len(made), len({p for p, _ in made}))
        assert got[key].pay_rise == (pytest.approx(sum(rises) / len(rises)) if rises else None)


def test_reasons_of_rejected_messages(spark):
    values = {
        '{"sender":"1","receiver":2,"message":""}': None, '{"sender":"abc","message":5}': ["sender_invalid", "receiver_invalid", "message_invalid"],
        "{}": ["sender_invalid", "receiver_invalid", "message_invalid"], '{"sender":1,"receiver":"","message":"x"}': ["receiver_invalid"],
        '{"sender":1,"receiver":2,"message":null}': ["message_invalid"], "[1]": ["not_json_object"], '{"sender":1,"receiver":2,"message":"x': ["not_json_object"],
        '[{"sender":1,"receiver":2,"message":"x"}]': ["not_json_object"], "null": ["not_json_object"], "": ["not_json_object"], "7": ["not_json_object"],
    }
    rows = [("t", 0, k, dt.datetime(2024, 1, 1), v.encode()) for k, v in enumerate(values)] + [("t", 0, 99, None, None)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    got = {r.offset: r.reasons for r in msg.rejected_records(records).collect()}
    assert got == {k: why for k, why in enumerate(values.values()) if why} | {99: ["not_json_object"]}


@pytest.mark.parametrize("scale", SCALES)
def test_every_landing_line_is_accounted_for(spark, root, scale):
    rows = checks.load_reconciliation(spark, f"{root}/{scale}")
    assert rows.where("received <> late + stored + rejected + merged").isEmpty()
    received = {r.feed: r.n for r in rows.groupBy("feed").agg(F.sum("received").alias("n")).collect()}
    span = F.to_date("file_time").between("2024-01-01", "2024-06-30")
    assert received == {feed: table(spark, f"{root}/{scale}", feed).where(span).count() for feed in received} and len(received) == 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_messages_sent_again_never_help(spark, root, scale):
    rows = strikes.retry_strike_corrections(spark, f"{root}/{scale}").collect()
    replay = {r.employee_id: r for r in strikes.strike_replay(spark, f"{root}/{scale}").collect()}
    for r in rows:
        known = replay[r.employee_id]
        assert r.extra_strikes > 0 and (r.strike_count, r.new_salary, r.terminated_on) == (known.strike_count, known.new_salary, known.terminated_on)
        assert r.true_terminated_on is None or r.terminated_on <= r.true_terminated_on
    assert rows or scale == "odd"
