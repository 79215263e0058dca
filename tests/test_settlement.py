"""The stored daily settlement against a plain model of it. People, pay and messages are made up for the tests."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

from staffline.plans import settlement
from staffline.plans.inputs import staged_periods
from staffline.sources import sinks
from tests import models
from tests.compare import bag, diff, spark_bag

FIRST = dt.date(2024, 1, 1)
LAST = dt.date(2024, 1, 8)


def day(n):
    return dt.datetime(2024, 1, n, 3, tzinfo=dt.timezone.utc)


def epoch(n):
    return str(int(dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc).timestamp()))


# (day, employee, title, start, end, salary)
PERIODS = [
    (1, 1, "Clerk", 1, None, 100), (5, 1, "Clerk", 5, None, 90), (4, 2, "Cook", 4, None, 70),
    (1, 3, "Guard", 1, 3, 50), (1, 3, "Guard", 1, None, 80), (1, 4, "Clerk", 1, None, 60), (6, 4, "Lead", 6, None, 65),
]
# (day, sender, flagged messages)
STRIKES = [(1, 1, 4), (3, 1, 6), (4, 1, 2), (7, 1, 10), (2, 2, 12), (5, 2, 3), (3, 3, 11), (2, 4, 9), (8, 4, 1)]


def write_inputs(spark, folder):
    rows = [("f", day(d), str(e), t, epoch(s), epoch(n) if n else None, str(p)) for d, e, t, s, n, p in PERIODS]
    names = "file_name string, file_time timestamp, emp_id string, designation string, start_date string, end_date string, salary string"
    spark.createDataFrame(rows, names).write.parquet(f"{folder}/period_feed.parquet")
    sent = [(json.dumps({"sender": e, "receiver": 9, "message": "so bad"}).encode(), day(d)) for d, e, n in STRIKES for _ in range(n)]
    spark.createDataFrame(sent, "value binary, timestamp timestamp").write.parquet(f"{folder}/message_records.parquet")
    lists = [("marked", "m", '["bad"]'), ("vocab", "v", '["bad", "so"]')]
    spark.createDataFrame(lists, "list_name string, file_name string, body string").write.parquet(f"{folder}/word_lists.parquet")


def model(batches):
    history, count, dismissed = [], Counter(), []
    for n in range(1, LAST.day + 1):
        today = dt.date(2024, 1, n)
        batch = [dict(r) for r in batches if r["processed_date"] == today]
        models._close(history, batch)
        history = models._dedupe(history + batch)
        employed = {r["emp_id"] for r in history if r["end_date"] is None}
        for d, e, k in STRIKES:
            if d == n and e in employed:
                count[e] += k
        for e in [e for e in count if count[e] >= 10]:
            dismissed.append((n, e))
            del count[e]
            for r in history:
                if r["emp_id"] == e and r["status"] == "ACTIVE":
                    r.update(end_date=today, status="INACTIVE")
        history = models._dedupe(history)
    return history, count, dismissed


def test_days_settled_in_order(spark, tmp_path):
    write_inputs(spark, tmp_path / "in")
    batches = [r.asDict() for r in staged_periods(spark, str(tmp_path / "in")).collect()]
    history, count, dismissed = model(batches)
    assert dismissed == [(3, 1), (3, 3), (7, 1), (8, 4)]
    expected = bag([tuple(r[c] for c in models.COLS) for r in history])

    root = str(tmp_path / "out")
    got = spark_bag(settlement.settle_workforce_days(spark, str(tmp_path / "in"), FIRST, LAST, root).select(*models.COLS))
    assert got == expected, diff(got, expected)
    ledger = sinks.read_snapshot(spark, root, "ledger", LAST).collect()
    assert {r.employee_id: r.strike_count for r in ledger} == dict(count) == {2: 3}
    assert ledger[0].new_salary == models.penalty(Decimal(70), 3)
    # only the last day's messages are still stored, and the day can be settled again
    messages = settlement.stored_messages(spark, root)
    assert messages.count() == 1
    stored = spark.read.schema(settlement.BATCH_SCHEMA).parquet(f"{root}/batches")
    settlement.settle_day(spark, root, LAST, stored, messages)
    again = spark_bag(sinks.read_snapshot(spark, root, "periods", LAST).select(*models.COLS))
    assert again == expected, diff(again, expected)


def test_span_equals_days_settled_one_by_one(spark, tmp_path):
    write_inputs(spark, tmp_path / "in")
    span, daily = str(tmp_path / "span"), str(tmp_path / "daily")
    settlement.settle_workforce_days(spark, str(tmp_path / "in"), FIRST, LAST, span)
    settlement.start_state(spark, daily, FIRST - dt.timedelta(days=1))
    settlement.land_inputs(spark, str(tmp_path / "in"), daily, FIRST, LAST)
    batches = spark.read.schema(settlement.BATCH_SCHEMA).parquet(f"{daily}/batches")
    messages = settlement.stored_messages(spark, daily)
    for n in range(LAST.day):
        day = FIRST + dt.timedelta(days=n)
        settlement.settle_day(spark, daily, day, batches, messages)
        settlement.restore_day(spark, span, day)
        for name in settlement.STATE:
            got, expected = (spark_bag(sinks.read_snapshot(spark, at, name, day)) for at in (span, daily))
            assert got == expected, (name, day, diff(got, expected))
