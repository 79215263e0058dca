"""Leave jobs over the landing tables: loads, reports and views, each a function of (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import leave as lv
from staffline.operators import periods as pr
from staffline.operators import yearly as yr
from staffline.plans import daily
from staffline.plans.inputs import FIRST_DAY, LAST_DAY, history, holiday_dates, leave_runs, live_leave, table
from staffline.session import materialize, new_work_dir
from staffline.sources import sinks


def clean_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leave line typed, whatever its arrival time."""
    return lv.clean_leave(table(spark, data_dir, "leave_feed"))


def load_leave(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY, root: str | None = None) -> DataFrame:
    """Live and archive tables after the daily runs through ``as_of``, tagged ``stored_in``.

    All runs are written in one job into the live and archive tables,
    partitioned by run day (a rerun of a day replaces only that day), and read back.
    """
    root = root or new_work_dir(spark, "leave")
    daily.load_leave_span(spark, data_dir, root, FIRST_DAY, as_of)
    return daily.stored_leave(spark, root, as_of)


def leave_archive_moves(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2024, 12, 1),
    last_day: dt.date = dt.date(2025, 1, 31),
    root: str | None = None,
) -> DataFrame:
    """Live leave rows that a change of year moved to the archive, with the day of the run that moved them."""
    root = root or new_work_dir(spark, "leave")
    daily.load_leave_span(spark, data_dir, root, first_day, last_day, "leave_feed_newyear")
    return daily.leave_archive(spark, root).where("part = 'moved'").select("run_day", "emp_id", "date", "status")


def load_leave_supersede(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Live table when a later day's application replaces the stored one of the same key."""
    return lv.superseding_live_leave(leave_runs(spark, data_dir, FIRST_DAY, as_of), as_of)


def leave_spells(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Spells of absence: each person's leave days joined across weekends and holidays."""
    leave = load_leave_supersede(spark, data_dir, as_of).where((F.col("status") == lv.ACTIVE) & F.col("emp_id").isNotNull())
    return lv.leave_spells(materialize(leave), holiday_dates(spark, data_dir))


def load_leave_prefer_cancelled(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Live table when a same-day cancellation wins over an active application."""
    return live_leave(spark, data_dir, as_of, prefer=lv.CANCELLED)


def leave_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys sent with more than one status in one day's files, and the status kept."""
    return lv.status_conflicts(leave_runs(spark, data_dir))


def working_days(spark: SparkSession, data_dir: str, first_day=FIRST_DAY, last_day=LAST_DAY) -> DataFrame:
    """Working-day count behind the heavy-leave threshold, for each run date of the span."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("as_of"))
    return lv.working_days_by_date(holiday_dates(spark, data_dir), days)


def potential_leave_report(
    spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY, out_path: str | None = None
) -> DataFrame:
    """Employees whose distinct active leave days exceed 8% of the year's working days.

    Overwrites the report table at ``out_path`` (a fresh folder under the
    checkpoint root when not given) and returns the report.
    """
    report = lv.heavy_leave(live_leave(spark, data_dir, as_of), holiday_dates(spark, data_dir), as_of)
    path = out_path or new_work_dir(spark, "potential_leave")
    sinks.overwrite_table(report, path)
    return spark.read.parquet(path)


def potential_leave_upcoming_only(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Heavy-leave report over the working days after ``as_of`` up to year end, on both sides."""
    return lv.heavy_upcoming_leave(live_leave(spark, data_dir, as_of), holiday_dates(spark, data_dir), as_of)


def _quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    return yr.valid_quotas(table(spark, data_dir, "quota_feed"))


def quota_usage_report(
    spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY, out_folder: str | None = None
) -> DataFrame:
    """Employees above 80% of their leave quota this year; also written as one CSV per year."""
    report = lv.quota_usage(live_leave(spark, data_dir, as_of), _quotas(spark, data_dir), as_of)
    folder = out_folder or new_work_dir(spark, "quota_usage")
    path = sinks.write_csv_report(report, folder, as_of.year)
    return spark.read.schema(report.schema).option("header", True).csv(path)


def quota_usage_match_year(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Quota usage comparing this year's leave with this year's quota rows only."""
    return lv.quota_usage(live_leave(spark, data_dir, as_of), _quotas(spark, data_dir), as_of, match_year=True)


def quota_balance(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Remaining leave this year per employee with a quota row for the year."""
    return lv.quota_balance(live_leave(spark, data_dir, as_of), _quotas(spark, data_dir), as_of)


def upcoming_absences(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """How many people of each designation are on leave on each day after ``as_of``, and how many there are."""
    roles = materialize(pr.current_roles(history(spark, data_dir)).select("emp_id", "designation"))
    return lv.absences(load_leave_supersede(spark, data_dir, as_of), roles, as_of)
