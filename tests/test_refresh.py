"""The daily chain over tables that change together."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffline.operators import leave as lv
from staffline.plans import history, leave, refresh, stored_history
from staffline.plans.inputs import leave_runs, loaded_employees
from staffline.sources import commits
from tests.compare import diff, spark_bag


def tables(spark, root):
    return {name: spark_bag(refresh.stored(spark, root, name)) for name in refresh.SCHEMAS}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_stopped_run_shows_nothing(spark, root, scale, tmp_path, monkeypatch):
    data_dir, store = f"{root}/{scale}", str(tmp_path / "store")
    first, last = dt.date(2024, 6, 27), dt.date(2024, 6, 30)
    monkeypatch.setattr(refresh, "HISTORY_PARTS", 2)  # so that the history is also written whole
    refresh.backfill(spark, data_dir, store, first)
    refresh.refresh_day(spark, data_dir, store, first + dt.timedelta(days=1))
    refresh.refresh_day(spark, data_dir, store, first + dt.timedelta(days=2))
    before = tables(spark, store)
    for name in refresh.run_day(spark, data_dir, store, last):
        if name == "leave":
            break
    assert tables(spark, store) == before

    refresh.refresh_day(spark, data_dir, store, last)
    refresh.refresh_day(spark, data_dir, store, last)  # a day that runs again replaces itself
    after = tables(spark, store)
    runs = leave_runs(spark, data_dir)
    expected = {
        "employees": loaded_employees(spark, data_dir),
        "periods": history.merge_periods(spark, data_dir),
        "headcount": history.headcount_report(spark, data_dir),
        "leave": lv.live_leave(runs, last),
        "leave_archive": lv.stored_leave(runs, last).where("stored_in = 'archive'").drop("stored_in"),
        "potential_leave": leave.potential_leave_report(spark, data_dir),
    }
    for name, rows in expected.items():
        assert after[name] == (bag := spark_bag(rows)), (name, diff(after[name], bag))


def test_a_repeated_day_sets_aside_what_was_built_on_it(spark, tmp_path):
    root, schema = str(tmp_path / "store"), "n int"
    commits.create_store(spark, root)
    for day, n in [(1, 1), (2, 2), (3, 3), (2, 20)]:
        run = commits.Run(spark, root, dt.date(2024, 1, day))
        run.write(spark.createDataFrame([(n,)], schema), "t")
        run.commit()
    rows = lambda through=None: sorted(r.n for r in commits.read_table(spark, root, "t", schema, through).collect())
    assert (rows(), rows(dt.date(2024, 1, 1)), rows(dt.date(2023, 1, 1))) == ([1, 20], [1], [])


def test_differences_count_repeated_rows(spark):
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "n int")
    changed = commits.differences(frame([1, 1, None, 2]), frame([1, None, 3, 3]))
    assert sorted((r.n, r.change) for r in changed.collect()) == [(1, "removed"), (2, "removed"), (3, "added"), (3, "added")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_files_count_as_if_in_time(spark, root, scale, tmp_path):
    data_dir, store, last = f"{root}/{scale}", str(tmp_path / "store"), dt.date(2024, 6, 30)
    refresh.backfill(spark, data_dir, store, last)
    refresh.bring_in_late_files(spark, data_dir, store, last)
    corrected = tables(spark, store)

    # the same files, all moved into their windows
    for name in ("staff_feed", "period_feed", "leave_feed", "holiday_feed"):
        landed = spark.read.parquet(f"{data_dir}/{name}.parquet")
        on_time = F.date_trunc("day", "file_time") if name != "holiday_feed" else F.col("file_time")
        landed.withColumn("file_time", on_time).write.parquet(f"{tmp_path}/in/{name}.parquet")
    refresh.backfill(spark, f"{tmp_path}/in", f"{tmp_path}/expected", last)
    expected = tables(spark, f"{tmp_path}/expected")
    for name in set(expected) - {"headcount"}:  # which keeps the last count of roles that only the past knew
        assert corrected[name] == expected[name], (name, diff(corrected[name], expected[name]))
    refresh.bring_in_late_files(spark, data_dir, store, last)
    assert tables(spark, store) == corrected


def test_history_read_back_from_its_changes(spark, root, tmp_path):
    data_dir, day = f"{root}/sf0.001", dt.date(2024, 3, 7)
    changes = history.period_history_changes(spark, data_dir, root=str(tmp_path))
    before = spark_bag(changes)
    assert spark_bag(stored_history.history_as_of(changes, day)) == spark_bag(history.merge_periods(spark, data_dir, day))
    stored_history.merge_day_again(spark, data_dir, str(tmp_path), day)
    assert spark_bag(spark.read.parquet(f"{tmp_path}/period_changes").select(changes.columns)) == before
