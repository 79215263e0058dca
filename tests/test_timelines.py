"""The one-pass settlement of people against the day-by-day merge and settlement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffline.operators import timelines
from staffline.plans.inputs import staged_periods
from staffline.session import materialize
from tests import models
from tests.compare import bag, diff, spark_bag


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_after_any_day(spark, root, scale):
    """Also with employees left out, periods closed twice and copies of a period."""
    batches = materialize(staged_periods(spark, f"{root}/{scale}"))
    versions = materialize(timelines.history_versions(timelines.settle_people(batches)))
    rows = [r.asDict() for r in batches.collect()]
    days = sorted({r["processed_date"] for r in rows})
    history = []
    for i, day in enumerate(days):
        batch = [dict(r) for r in rows if r["processed_date"] == day]
        models._close(history, batch)
        history = models._dedupe(history + batch)
        if i % 45 == 0 or day == days[-1]:
            got = spark_bag(timelines.history_on(versions, day).select(*models.COLS))
            assert got == (expected := bag([tuple(r[c] for c in models.COLS) for r in history])), diff(got, expected)
    added = timelines.changes(versions).where(F.col("run_day") <= dt.date(2024, 3, 1))
    signed = F.sum(F.when(F.col("change") == "added", 1).otherwise(-1))
    total = added.groupBy(*models.COLS).agg(signed.alias("n")).where("n <> 0")
    assert total.where("n <> 1").isEmpty()
    assert spark_bag(total.drop("n")) == spark_bag(timelines.history_on(versions, dt.date(2024, 3, 1)).select(*models.COLS))
