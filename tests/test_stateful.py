"""One-pass Spark plans of the day-by-day jobs against literal day-by-day models."""

import datetime as dt
from collections import Counter

import pytest

from staffline.operators import periods as pr
from staffline.operators import strikes as st
from staffline.plans import history as hist_jobs
from staffline.plans.inputs import FIRST_DAY, LAST_DAY, staged_periods
from tests import models
from tests.compare import bag, diff, spark_bag

SCALES = ["sf0.001", "sf0.01", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _history_bag(rows):
    return bag([tuple(r[c] for c in models.COLS) for r in rows])


@pytest.fixture(scope="module")
def staged(spark, root):
    return {s: _rows(staged_periods(spark, f"{root}/{s}")) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
def test_merge_periods_equals_daily_merges(spark, root, staged, scale):
    expected = _history_bag(models.merge_days(staged[scale]))
    got = spark_bag(hist_jobs.merge_periods(spark, f"{root}/{scale}").select(*models.COLS))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_merge_as_written_equals_daily_deletes(spark, root, staged, scale):
    expected = _history_bag(models.merge_days(staged[scale], as_written=True))
    got = spark_bag(hist_jobs.merge_periods_as_written(spark, f"{root}/{scale}").select(*models.COLS))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_headcount_report_equals_daily_upserts(spark, root, staged, scale):
    expected = Counter(models.upserted_headcount(staged[scale]).items())
    got = Counter((r[0], r[1]) for r in hist_jobs.headcount_report(spark, f"{root}/{scale}").collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_headcount_drop_stale_and_by_day(spark, root, staged, scale):
    final = models.merge_days(staged[scale])
    active = Counter(h["designation"] for h in final if h["status"] == "ACTIVE" and h["designation"] is not None)
    got = Counter({r[0]: r[1] for r in hist_jobs.headcount_report_drop_stale(spark, f"{root}/{scale}").collect()})
    assert got == active
    by_day = Counter()
    day = FIRST_DAY
    while day <= LAST_DAY:
        for h in final:
            if h["start_date"] is None or h["designation"] is None:
                continue
            if h["start_date"] <= day and (h["end_date"] is None or day < h["end_date"]):
                by_day[(day, h["designation"])] += 1
        day += dt.timedelta(days=1)
    expected = bag([(d, des, n) for (d, des), n in by_day.items()])
    got = spark_bag(hist_jobs.headcount_by_day(spark, f"{root}/{scale}"))
    assert got == expected, diff(got, expected)


def test_daily_merge_step_equals_backfill(spark, root):
    """Iterating the daily merge over the first days gives the one-pass history of those days."""
    data_dir = f"{root}/sf0.001"
    batches = staged_periods(spark, data_dir)
    days = sorted(r[0] for r in batches.select("processed_date").distinct().collect())[:4]
    hist = spark.createDataFrame([], batches.schema)
    for d in days:
        hist = spark.createDataFrame(pr.merge_day(hist, batches.where(batches.processed_date == d)).collect(), batches.schema)
    one_pass = pr.merge_history(batches.where(batches.processed_date <= days[-1]))
    assert spark_bag(hist.select(*models.COLS)) == spark_bag(one_pass.select(*models.COLS))


def test_stored_daily_settlement_equals_replay(spark, root, tmp_path):
    """Settling day by day through stored snapshots gives the one-pass ledger of the same span."""
    from staffline.plans import daily
    from staffline.plans.inputs import strike_state

    data_dir = f"{root}/sf0.01"
    last = FIRST_DAY + dt.timedelta(days=6)
    roles = hist_jobs.current_roles(spark, data_dir)
    ledger = daily.strike_days(spark, data_dir, str(tmp_path), FIRST_DAY, last, roles)
    expected = st.ledger_of(strike_state(spark, data_dir, last))
    assert spark_bag(ledger) == spark_bag(expected)
