"""Audits and reports over the stored tables against plain Python over the same rows."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffline.operators import periods as pr
from staffline.operators import quality
from staffline.operators import strikes as st
from staffline.plans import checks, daily, history, leave, staff, strikes
from staffline.plans.inputs import LAST_DAY
from tests import models
from tests.compare import bag, diff, spark_bag

D = dt.date
SCALES = ["sf0.01", "odd"]


def test_ledger_by_day_equals_daily_settlement(spark):
    """Made-up strikes: a cooldown to zero, a strike on the day of a cooldown, a termination."""
    rows = [(1, D(2024, 1, 2), 2), (1, D(2024, 2, 1), 1), (2, D(2024, 1, 1), 1), (3, D(2024, 1, 5), 9), (3, D(2024, 1, 6), 1), (3, D(2024, 1, 9), 1), (4, D(2024, 1, 3), 3)]
    counts = [dict(employee_id=e, day=d, strike_count=n, last_strike_at=dt.datetime.combine(d, dt.time(9))) for e, d, n in rows]
    frame = spark.createDataFrame([tuple(r.values()) for r in counts], "employee_id bigint, day date, strike_count bigint, last_strike_at timestamp_ntz")
    frame = frame.withColumn("last_strike_at", F.col("last_strike_at").cast("timestamp"))
    roles = spark.createDataFrame([(e, Decimal(1000)) for e in range(1, 5)], "emp_id bigint, salary decimal(10,0)")
    pay = {e: Decimal("1000.00") for e in range(1, 5)}
    expected = []
    for k in range(100):
        day = D(2024, 1, 1) + dt.timedelta(days=k)
        ledger = models.settle_days(counts, pay, D(2024, 1, 1), day)[0]
        expected += [(day, e, r["count"], r["last"], r["salary"], models.penalty(r["salary"], r["count"])) for e, r in ledger.items()]
    got = spark_bag(st.ledger_by_day(frame, roles, D(2024, 1, 1), D(2024, 4, 9)).withColumn("last_strike_date", F.col("last_strike_date").cast("timestamp_ntz")))
    assert got == bag(expected), diff(got, bag(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_ledger_by_day_ends_in_the_ledger(spark, root, scale):
    last = strikes.strike_ledger_by_day(spark, f"{root}/{scale}").where(F.col("day") == F.lit(LAST_DAY)).drop("day")
    assert spark_bag(last) == spark_bag(strikes.strike_day(spark, f"{root}/{scale}"))


@pytest.mark.parametrize("scale", SCALES)
def test_payroll_register(spark, root, scale):
    data_dir = f"{root}/{scale}"
    outcome = {r.employee_id: r for r in strikes.strike_replay(spark, data_dir).collect()}
    names = {r.emp_id: r.name for r in history.employee_roster(spark, data_dir).collect()}
    expected = []
    for r in history.current_roles(spark, data_dir).collect():
        found = outcome.get(r.emp_id)
        if found and found.terminated_on:
            continue
        n = found.strike_count if found else 0
        pay = None if r.salary is None else models.penalty(r.salary, n)
        expected.append((r.emp_id, names.get(r.emp_id), r.designation, r.salary, n, pay))
    got = spark_bag(strikes.payroll_register(spark, data_dir))
    assert got == bag(expected), diff(got, bag(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_staff_turnover(spark, root, scale):
    people = defaultdict(list)
    for r in history.merge_periods(spark, f"{root}/{scale}").collect():
        people[r.emp_id].append((r.start_date, r.end_date))
    joined, left = Counter(), Counter()
    for emp_id, rows in people.items():
        starts = [s for s, _ in rows if s]
        if emp_id is None or not starts:
            continue
        joined[min(starts).replace(day=1)] += 1
        if all(e for _, e in rows):
            left[max(e for _, e in rows).replace(day=1)] += 1
    expected, in_post = [], 0
    for month in sorted(joined | left):
        in_post += joined[month] - left[month]
        expected.append((month, joined[month], left[month], in_post))
    got = spark_bag(history.staff_turnover(spark, f"{root}/{scale}"))
    assert got == bag(expected), diff(got, bag(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_upcoming_absences(spark, root, scale):
    data_dir = f"{root}/{scale}"
    roles = {r.emp_id: r.designation for r in history.current_roles(spark, data_dir).collect()}
    posts = Counter(roles.values())
    away = Counter(
        (r.date, roles[r.emp_id])
        for r in leave.load_leave_supersede(spark, data_dir).collect()
        if r.status == "ACTIVE" and r.date > LAST_DAY and r.emp_id in roles
    )
    got = spark_bag(leave.upcoming_absences(spark, data_dir))
    assert got == bag([(d, p, n, posts[p]) for (d, p), n in away.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_repeated_keys(spark, root, scale):
    data_dir = f"{root}/{scale}"
    keyed = [
        ("employees", staff.load_employees(spark, data_dir), lambda r: (r.emp_id, r.processed_date, None)),
        ("quotas", staff.load_quotas(spark, data_dir), lambda r: (r.emp_id, None, r.year)),
        ("holidays", staff.load_holidays(spark, data_dir), lambda r: (None, r.date, None)),
        ("leave", leave.load_leave(spark, data_dir).where("stored_in = 'leave'"), lambda r: (r.emp_id, r.date, None)),
    ]
    expected = []
    for name, rows, key in keyed:
        groups = defaultdict(list)
        for r in rows.collect():
            groups[key(r)].append(tuple(r))
        expected += [(name, *k, len(g), len(set(g))) for k, g in groups.items() if len(g) > 1]
    got = spark_bag(checks.repeated_keys(spark, data_dir))
    assert got == bag(expected), diff(got, bag(expected))


def test_repeated_keys_take_nulls_as_equal(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (None, None), (1, "a")], "k int, v string")
    assert [tuple(r) for r in quality.repeated_keys(rows, ["k"]).collect()] == [(None, 3, 2)]


def _moves(rows, first, last):
    """Leave runs one day at a time: (moved rows with their run day, live rows, archived rows)."""
    by_day = defaultdict(list)
    for r in rows:
        by_day[r.run_day].append(r)
    live, archive, moved = [], [], []
    for day in sorted(by_day):
        year = D(day.year, 1, 1)
        best = {}
        for r in by_day[day]:
            if r.date is None:
                continue
            if r.date < year:
                archive.append((r.emp_id, r.date, r.status))
                continue
            rank = ({"ACTIVE": 0, "CANCELLED": 1}.get(r.status, 2), r.status is None, r.status or "")
            best[r.emp_id, r.date] = min(best.get((r.emp_id, r.date), (rank, r.status)), (rank, r.status), key=lambda x: x[0])
        live += [(*key, status) for key, (_, status) in best.items()]
        expired = [r for r in live if r[1] < year]
        live = [r for r in live if r[1] >= year]
        archive += expired
        moved += [(day, *r) for r in expired]
    return moved, live, archive


def test_change_of_year_moves_live_rows(spark, root, tmp_path):
    from staffline.operators import leave as lv
    from staffline.sources import feeds

    data_dir, first, last = f"{root}/sf0.001", D(2024, 12, 1), D(2025, 1, 31)
    runs = lv.clean_leave(feeds.with_run_day(feeds.read_table(spark, data_dir, "leave_feed_newyear"), first, last))
    moved, live, archive = _moves(runs.collect(), first, last)
    tables = bag([(*r, "leave") for r in live] + [(*r, "archive") for r in archive])
    path = str(tmp_path / "t")
    assert moved and spark_bag(leave.leave_archive_moves(spark, data_dir, root=path)) == bag(moved)
    assert spark_bag(daily.stored_leave(spark, path, last)) == tables
    # the run that moved them, and a later one, run again
    for day in (moved[0][0], last):
        daily.load_leave_day(spark, data_dir, path, day, "leave_feed_newyear")
        assert spark_bag(daily.stored_leave(spark, path, last)) == tables


def test_current_roles_and_conflicts_on_made_up_rows(spark):
    rows = [
        (1, "A", D(2024, 1, 1), None, 10, "ACTIVE"), (1, "B", D(2024, 2, 1), None, 5, "INACTIVE"), (1, "C", None, None, 99, "ACTIVE"),
        (2, "B", D(2024, 1, 1), None, 7, "ACTIVE"), (2, "A", D(2024, 1, 1), None, 7, "ACTIVE"), (2, "A", D(2024, 1, 1), None, None, "ACTIVE"),
        (3, "A", D(2024, 1, 1), D(2024, 3, 1), 7, "INACTIVE"), (None, "A", D(2024, 1, 1), None, 7, "ACTIVE"),
    ]
    held = spark.createDataFrame(
        [(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in rows],
        "emp_id bigint, designation string, start_date date, end_date date, salary decimal(10,0), status string",
    )
    assert sorted(map(tuple, pr.current_roles(held).collect())) == [(1, "B", D(2024, 2, 1), 5, 3), (2, "A", D(2024, 1, 1), 7, 3)]
    assert sorted(map(tuple, pr.open_period_conflicts(held).collect())) == [(1, 3, 2, ["A", "B", "C"]), (2, 3, 3, ["A", "B"])]


def test_terminations_end_active_periods(spark):
    """Made-up state: one person terminated, one not."""
    state = spark.createDataFrame([(1, D(2024, 2, 3)), (2, None)], "employee_id bigint, terminated_on date")
    rows = [(1, "A", D(2024, 1, 1), None, "ACTIVE"), (1, "B", D(2023, 1, 1), D(2024, 1, 1), "INACTIVE"), (2, "A", D(2024, 1, 1), None, "ACTIVE")]
    held = spark.createDataFrame(rows, "emp_id bigint, designation string, start_date date, end_date date, status string").withColumn("salary", F.lit(5))
    assert [tuple(r) for r in st.terminations(state, held).collect()] == [(1, "A", D(2024, 1, 1), D(2024, 2, 3), 5, "INACTIVE")]
