"""Employment-history jobs: staging, the SCD2 merge, headcount and role views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staffline.operators import periods as pr
from staffline.operators import timelines
from staffline.plans import stored_history
from staffline.plans.inputs import FIRST_DAY, LAST_DAY, daily_runs, history, loaded_people, staged_once, staged_periods
from staffline.session import new_work_dir
from staffline.sources import sinks


def stage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's period files as a staging batch: one row per period, top salary, status."""
    return staged_periods(spark, data_dir)


def stage_periods_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging batches with salaries kept to the cent."""
    return staged_periods(spark, data_dir, salary_scale=2)


def period_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.period_violations(daily_runs(spark, data_dir, "period_feed"))


def merge_periods(spark: SparkSession, data_dir: str, last_day: dt.date = LAST_DAY, root: str | None = None) -> DataFrame:
    """History after merging every day's batch of the span, as a type-2 slowly changing dimension.

    Each history row is stored once with the days on which it was in the history, which is thus
    stored as of every day (see :mod:`staffline.plans.stored_history`).
    """
    root = root or new_work_dir(spark, "history")
    people = timelines.settle_people(staged_periods(spark, data_dir, last_day=last_day))
    timelines.history_versions(people).write.mode("overwrite").parquet(f"{root}/versions")
    return stored_history.after(spark, root, last_day)


def period_history_changes(spark: SparkSession, data_dir: str, last_day: dt.date = LAST_DAY, root: str | None = None) -> DataFrame:
    """What each day's merge added to the history and removed from it, stored by day."""
    path = f"{root or new_work_dir(spark, 'history')}/period_changes"
    people = timelines.settle_people(staged_periods(spark, data_dir, last_day=last_day))
    changes = timelines.changes(timelines.history_versions(people))
    sinks.replace_partitions(changes, path, ["run_day"])
    return spark.read.schema(changes.schema).parquet(path).select(changes.columns)


def merge_periods_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """History under the original value-based duplicate delete."""
    return pr.merge_history_as_written(staged_once(spark, data_dir))


def headcount_report(spark: SparkSession, data_dir: str, last_day: dt.date = LAST_DAY, root: str | None = None) -> DataFrame:
    """Daily upserted headcount: each designation keeps the count of the last day it was counted.

    The headcount table stores what each day puts into the report, so it can be read as of any day.
    """
    path = f"{root or new_work_dir(spark, 'headcount')}/headcount"
    upserts = pr.headcount_upserts(pr.active_intervals(staged_once(spark, data_dir, last_day)), last_day)
    upserts.coalesce(1).write.mode("overwrite").parquet(path)
    return pr.latest_headcount(spark.read.schema(upserts.schema).parquet(path))


def headcount_report_drop_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount of the final history only: designations with nobody active are absent."""
    return pr.active_headcount(history(spark, data_dir))


def headcount_by_day(spark: SparkSession, data_dir: str, first_day=FIRST_DAY, last_day=LAST_DAY) -> DataFrame:
    """Point-in-time headcount per designation for each day of the span."""
    return pr.headcount_by_day(history(spark, data_dir), first_day, last_day)


def current_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's one current role and pay from the open history rows."""
    return pr.current_roles(history(spark, data_dir))


def open_period_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.open_period_conflicts(history(spark, data_dir))


def employee_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest personal record per employee joined with the current role and pay."""
    roles = pr.current_roles(history(spark, data_dir))
    return loaded_people(spark, data_dir).join(roles, "emp_id", "left").select(
        "emp_id", "name", "age", "designation", "start_date", "salary"
    )


def headcount_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active history rows whose NULL designation fails the headcount key."""
    return pr.null_designation_actives(history(spark, data_dir))


def staff_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who joined and left per month, and the staff that results."""
    return pr.turnover(history(spark, data_dir))


def career_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which roles people move between, and what a move does to their pay."""
    return pr.career_moves(history(spark, data_dir))
