"""The 07:00 chain: six tables that a day's landing files change together.

Arrival check, employee load, history merge, headcount, leave load and heavy-leave report
of one day make one run of :mod:`staffline.sources.commits`. Each table takes in what the day
changes: the merge reads the people whom the day's files name, and the headcount only what
the merge changed. Now and then a history of many parts is written whole, to stay quick to read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import leave as lv
from staffline.operators import periods as pr
from staffline.operators import staff as sf
from staffline.plans.inputs import FIRST_DAY, LAST_DAY, daily_runs, holiday_dates, leave_runs, staged_periods, table
from staffline.plans.stored_history import merge_changes
from staffline.session import materialize, new_work_dir, use_utc
from staffline.sources import commits, feeds

#: Parts of the history after which a run stores it whole again.
HISTORY_PARTS = 31

SCHEMAS = {
    "employees": "name string, age int, emp_id bigint, processed_date date",
    "periods": "emp_id bigint, designation string, start_date date, end_date date, salary decimal(10,0), "
    "status string, processed_date date, change string",
    # ``in_post`` is the true count of the day, 0 once nobody is left; the report then keeps its last count
    "headcount": "designation string, active_employee_count bigint, in_post bigint",
    "leave": "emp_id bigint, date date, status string",
    "leave_archive": "emp_id bigint, date date, status string",
    "potential_leave": "emp_id bigint, upcoming_leaves int",
}


def stored(spark: SparkSession, root: str, name: str, through: dt.date | None = None) -> DataFrame:
    """A table as readers see it, after the last run or after that of ``through``."""
    rows = commits.read_table(spark, root, name, SCHEMAS[name], through)
    if name == "periods":
        return commits.net_rows(rows)
    return rows.drop("in_post")


def next_headcount(headcount: DataFrame, changes: DataFrame) -> DataFrame:
    """The report after a day that changed the history so; a designation with nobody left keeps its last count."""
    sign = F.when(F.col("change") == commits.ADDED, 1).otherwise(-1)
    active = changes.where((F.col("status") == pr.ACTIVE) & F.col("designation").isNotNull())
    moves = active.groupBy("designation").agg(F.sum(sign).alias("more"))
    in_post = (F.coalesce("in_post", F.lit(0)) + F.coalesce("more", F.lit(0))).cast("bigint")
    counted = headcount.join(moves, "designation", "full").withColumn("in_post", in_post)
    reported = F.when(F.col("in_post") > 0, F.col("in_post")).otherwise(F.col("active_employee_count"))
    return counted.select("designation", reported.alias("active_employee_count"), "in_post").where("active_employee_count is not null")


def backfill(spark: SparkSession, data_dir: str, root: str, through: dt.date) -> None:
    """A new store whose tables are as after the daily runs of all days up to ``through``."""
    use_utc(spark)
    commits.create_store(spark, root)
    run = commits.Run(spark, root, through)
    staff = sf.typed_employees(daily_runs(spark, data_dir, "staff_feed", FIRST_DAY, through))
    run.write(sf.employees_to_write(staff), "employees", whole=True)

    batches = materialize(staged_periods(spark, data_dir, last_day=through))
    history = run.write(pr.merge_history(batches).withColumn("change", F.lit(commits.ADDED)), "periods", whole=True)
    report = pr.upsert_headcount_over_days(pr.active_intervals(batches), through)
    now = pr.active_headcount(history).withColumnRenamed("active_employee_count", "in_post")
    run.write(report.join(now, "designation", "left").fillna(0, ["in_post"]), "headcount", whole=True)

    leave = materialize(lv.stored_leave(leave_runs(spark, data_dir, FIRST_DAY, through), through))
    live = run.write(leave.where("stored_in = 'leave'").drop("stored_in"), "leave", whole=True)
    run.write(leave.where("stored_in = 'archive'").drop("stored_in"), "leave_archive", whole=True)
    run.write(lv.heavy_leave(live, holiday_dates(spark, data_dir), through), "potential_leave", whole=True)
    run.commit()


def run_day(spark: SparkSession, data_dir: str, root: str, day: dt.date) -> Iterator[str]:
    """Run the chain for ``day``, giving each table's name once it is written; all show when the last one is.

    Each step starts from the tables of the day before, also when a day runs again. A feed without files in
    the day's window changes nothing; the report is made anew every day.
    """
    use_utc(spark)
    run = commits.Run(spark, root, day)
    before = day - dt.timedelta(days=1)

    def landed(feed: str) -> DataFrame:
        return feeds.arrivals(table(spark, data_dir, feed), day).withColumn("run_day", F.lit(day))

    run.write(sf.employees_to_write(sf.typed_employees(landed("staff_feed"))), "employees")
    yield "employees"

    history = stored(spark, root, "periods", before)
    batch = materialize(pr.top_salary_per_period(pr.typed_periods(landed("period_feed"))))
    changes = materialize(merge_changes(history, batch))
    if len(commits.parts_in_effect(spark, root, "periods", before)) < HISTORY_PARTS:
        run.write(changes, "periods")
    else:
        whole = commits.net_rows(history.withColumn("change", F.lit(commits.ADDED)).unionByName(changes))
        run.write(whole.withColumn("change", F.lit(commits.ADDED)), "periods", whole=True)
    yield "periods"

    headcount = commits.read_table(spark, root, "headcount", SCHEMAS["headcount"], before)
    run.write(next_headcount(headcount, changes), "headcount", whole=True)
    yield "headcount"

    typed = lv.clean_leave(landed("leave_feed"))
    live, new = stored(spark, root, "leave", before), lv.daily_live_rows(typed).drop("run_day")
    expired = lv.is_past_year(F.col("date"), F.lit(day))
    # the first files of a year also move what has expired; later days find nothing of the kind
    moved = live.where(expired) if not typed.isEmpty() else live.limit(0)
    changes_year = not moved.isEmpty()
    run.write(live.where(~expired).unionByName(new) if changes_year else new, "leave", whole=changes_year)
    yield "leave"
    run.write(lv.daily_archive_rows(typed).drop("run_day").unionByName(moved), "leave_archive")
    yield "leave_archive"

    live = live.where(~expired) if changes_year else live
    run.write(lv.heavy_leave(live.unionByName(new), holiday_dates(spark, data_dir), day), "potential_leave", whole=True)
    run.commit()
    yield "potential_leave"


def bring_in_late_files(spark: SparkSession, data_dir: str, root: str, last_day: dt.date) -> None:
    """Correct the tables as if the files that missed their windows had come in time.

    A late file belongs to the day of its own time. The history of people in late files is built
    anew from all their periods; that of others stays. A second call finds nothing to correct, but
    one is due after a day has run again.
    """
    use_utc(spark)
    run = commits.Run(spark, root, last_day, amends=True)

    def dated(feed: str) -> DataFrame:
        return feeds.with_file_day(table(spark, data_dir, feed), FIRST_DAY, last_day)

    staff = dated("staff_feed")
    days = materialize(staff.where(feeds.is_late()).select(F.col("run_day").alias("processed_date")).distinct())
    loaded = stored(spark, root, "employees").join(days, "processed_date", "left_semi")
    complete = sf.employees_to_write(sf.typed_employees(staff)).join(days, "processed_date", "left_semi").select(loaded.columns)
    run.write(commits.differences(loaded, complete).drop("change"), "employees")

    periods = dated("period_feed")
    people = materialize(pr.typed_periods(periods.where(feeds.is_late())).select("emp_id").distinct())

    def theirs(rows: DataFrame) -> DataFrame:
        return rows.join(people, rows["emp_id"].eqNullSafe(people["emp_id"]), "left_semi")

    corrected = pr.merge_history(materialize(pr.top_salary_per_period(theirs(pr.typed_periods(periods)))))
    changes = materialize(commits.differences(theirs(stored(spark, root, "periods")), corrected))
    run.write(changes, "periods")
    headcount = commits.read_table(spark, root, "headcount", SCHEMAS["headcount"])
    run.write(next_headcount(headcount, changes), "headcount", whole=True)

    # a late line can change which of a day's applications is kept
    leave = materialize(lv.stored_leave(lv.clean_leave(dated("leave_feed")), last_day))
    live = run.write(leave.where("stored_in = 'leave'").drop("stored_in"), "leave", whole=True)
    run.write(leave.where("stored_in = 'archive'").drop("stored_in"), "leave_archive", whole=True)
    run.write(lv.heavy_leave(live, holiday_dates(spark, data_dir), last_day), "potential_leave", whole=True)
    run.commit()


def refresh_day(spark: SparkSession, data_dir: str, root: str, day: dt.date) -> None:
    """Run the whole chain for ``day``."""
    for _ in run_day(spark, data_dir, root, day):
        pass


def daily_hr_refresh(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """The headcount table after the chain of ``day``, run on tables filled up to the day before."""
    root = new_work_dir(spark, "refresh")
    backfill(spark, data_dir, root, day - dt.timedelta(days=1))
    refresh_day(spark, data_dir, root, day)
    return stored(spark, root, "headcount")


def backfill_late_files(spark: SparkSession, data_dir: str, last_day: dt.date = LAST_DAY) -> DataFrame:
    """The employment history once files that missed their windows are brought into the stored tables."""
    root = new_work_dir(spark, "refresh")
    backfill(spark, data_dir, root, last_day)
    bring_in_late_files(spark, data_dir, root, last_day)
    return stored(spark, root, "periods")
