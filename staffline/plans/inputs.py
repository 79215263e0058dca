"""Typed inputs shared by the jobs: each landing table read once per plan, cleaned the same way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staffline.operators import leave as lv
from staffline.operators import messages as msg
from staffline.operators import periods as pr
from staffline.operators import staff as sf
from staffline.operators import strikes as st
from staffline.session import materialize, use_utc
from staffline.sources import feeds

# The span of daily runs a backfill covers unless told otherwise.
FIRST_DAY = dt.date(2024, 1, 1)
LAST_DAY = dt.date(2024, 6, 30)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return feeds.read_table(spark, data_dir, name)


def daily_runs(
    spark: SparkSession, data_dir: str, feed: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY
) -> DataFrame:
    """Landing rows of every daily run in the span, tagged with ``run_day``."""
    return feeds.with_run_day(table(spark, data_dir, feed), first_day, last_day)


def loaded_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the employee table after the daily runs of the span."""
    return sf.employees_to_write(sf.typed_employees(daily_runs(spark, data_dir, "staff_feed")))


def loaded_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest personal record of each employee in the employee table."""
    return sf.latest_records(loaded_employees(spark, data_dir))


def leave_runs(spark: SparkSession, data_dir: str, first_day=FIRST_DAY, last_day=LAST_DAY) -> DataFrame:
    return lv.clean_leave(daily_runs(spark, data_dir, "leave_feed", first_day, last_day))


def live_leave(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY, prefer: str = lv.ACTIVE) -> DataFrame:
    return lv.live_leave(leave_runs(spark, data_dir, FIRST_DAY, as_of), as_of, prefer)


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return lv.parsed_holiday_dates(table(spark, data_dir, "holiday_feed"))


def staged_periods(
    spark: SparkSession, data_dir: str, salary_scale: int = 0, first_day=FIRST_DAY, last_day=LAST_DAY
) -> DataFrame:
    typed = pr.typed_periods(daily_runs(spark, data_dir, "period_feed", first_day, last_day), salary_scale)
    return pr.top_salary_per_period(typed)


def staged_once(spark: SparkSession, data_dir: str, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Staged batches computed once; the history plans read them from several branches."""
    return materialize(staged_periods(spark, data_dir, last_day=last_day))


def history(spark: SparkSession, data_dir: str, last_day: dt.date = LAST_DAY) -> DataFrame:
    return pr.merge_history(staged_once(spark, data_dir, last_day))


def flag_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.flag_words(table(spark, data_dir, "word_lists"))


def moderated(spark: SparkSession, data_dir: str) -> DataFrame:
    records = table(spark, data_dir, "message_records")
    return msg.moderate(msg.parse_records(records), flag_words(spark, data_dir))


def strike_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Strikes per sender and day, and the current roles that set the pay they cut."""
    return msg.daily_strike_counts(moderated(spark, data_dir)), pr.current_roles(history(spark, data_dir))


def strike_state(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    counts, roles = strike_inputs(spark, data_dir)
    return st.replay(counts, roles, FIRST_DAY, as_of)
