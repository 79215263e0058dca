"""Leave applications: daily loads, archive, and the heavy-leave and quota reports.

The live table holds rows dated in the run's year or later, one per
(emp_id, date) and run; rows of past years go to the archive with every
repeat. All daily runs of a span are evaluated in one pass: a landing file
belongs to exactly one run (the day of its modification), so the per-day
de-duplication is a window partitioned by ``(run_day, emp_id, date)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.columns import is_weekday, is_weekend, lenient_integer, parse_iso_date

ACTIVE = "ACTIVE"
CANCELLED = "CANCELLED"
# Share of the year's working days above which leave use is reported.
HEAVY_LEAVE_SHARE = 0.08
# Quota use, in percent, above which an employee is reported.
QUOTA_ALERT_PERCENT = 80


def clean_leave(feed: DataFrame) -> DataFrame:
    """Every leave line typed: emp_id bigint, ISO date, status unchanged."""
    extra = [c for c in ("run_day",) if c in feed.columns]
    return feed.select(
        "file_name",
        "file_time",
        lenient_integer("emp_id", "bigint").alias("emp_id"),
        parse_iso_date("date").alias("date"),
        F.col("status"),
        *extra,
    )


def status_rank(prefer: str = ACTIVE) -> Column:
    """Sort key for the within-day choice: the preferred status, then the other known one."""
    other = CANCELLED if prefer == ACTIVE else ACTIVE
    s = F.col("status")
    return F.when(s == prefer, 0).when(s == other, 1).otherwise(2)


def _year_start(c: Column) -> Column:
    return F.trunc(c, "year")


def is_past_year(date: Column, as_of: Column) -> Column:
    """True when ``date`` lies before the year of ``as_of``; NULL for a NULL date."""
    return date < _year_start(as_of)


def daily_live_rows(typed_runs: DataFrame, prefer: str = ACTIVE) -> DataFrame:
    """Per run day, one row per (emp_id, date) dated in the run's year or later.

    ``typed_runs`` is :func:`clean_leave` output with ``run_day``. NULL keys
    compare equal, as in a grouped de-duplication.
    """
    current = typed_runs.where(~is_past_year(F.col("date"), F.col("run_day")))
    order = Window.partitionBy("run_day", "emp_id", "date").orderBy(
        status_rank(prefer), F.asc_nulls_last("status")
    )
    return (
        current.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .select("emp_id", "date", "status", "run_day")
    )


def daily_archive_rows(typed_runs: DataFrame) -> DataFrame:
    """Rows dated before their run's year, every repeat kept."""
    return typed_runs.where(is_past_year(F.col("date"), F.col("run_day"))).select(
        "emp_id", "date", "status", "run_day"
    )


def stored_leave(typed_runs: DataFrame, as_of: dt.date, prefer: str = ACTIVE) -> DataFrame:
    """Live and archive tables after the run of ``as_of``, tagged ``stored_in``.

    Live rows of a year before ``as_of``'s year have been moved to the archive
    by the first run of a later year.
    """
    cutoff = F.lit(as_of)
    live = daily_live_rows(typed_runs, prefer)
    expired = is_past_year(F.col("date"), cutoff)
    tagged_live = live.select(
        "emp_id", "date", "status", F.when(expired, "archive").otherwise("leave").alias("stored_in")
    )
    archived = daily_archive_rows(typed_runs).select("emp_id", "date", "status", F.lit("archive").alias("stored_in"))
    return tagged_live.unionByName(archived)


def live_leave(typed_runs: DataFrame, as_of: dt.date, prefer: str = ACTIVE) -> DataFrame:
    """The live table after the run of ``as_of``: repeats across days kept."""
    live = daily_live_rows(typed_runs, prefer)
    return live.where(~is_past_year(F.col("date"), F.lit(as_of))).select("emp_id", "date", "status")


def superseding_live_leave(typed_runs: DataFrame, as_of: dt.date) -> DataFrame:
    """Live table when each day's row replaces the stored one of the same key.

    One row per (emp_id, date): the status sent by the latest run day.
    """
    latest = Window.partitionBy("emp_id", "date").orderBy(F.desc("run_day"))
    return (
        daily_live_rows(typed_runs)
        .withColumn("_rn", F.row_number().over(latest))
        .where((F.col("_rn") == 1) & ~is_past_year(F.col("date"), F.lit(as_of)))
        .select("emp_id", "date", "status")
    )


def status_conflicts(typed_runs: DataFrame) -> DataFrame:
    """Keys sent with two or more statuses (NULL counting as one) in one day's files.

    ``kept`` is the status the daily load stores, NULL for a past-year date.
    """
    pick = F.min(F.struct(status_rank().alias("r"), F.col("status").isNull().alias("n"), F.col("status").alias("s")))
    grouped = (
        typed_runs.where(F.col("date").isNotNull())
        .groupBy("run_day", "emp_id", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(F.col("status").isNull().cast("int")).alias("_has_null"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
            pick.alias("_pick"),
        )
    )
    # the set of known statuses is bounded per key, so its size replaces a distinct count
    return grouped.where(F.size("statuses") + F.col("_has_null") >= 2).select(
        "run_day",
        "emp_id",
        "date",
        "statuses",
        "rows",
        F.when(~is_past_year(F.col("date"), F.col("run_day")), F.col("_pick.s")).alias("kept"),
    )


# ---------------------------------------------------------------- calendars


def year_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    return dt.date(as_of.year, 1, 1), dt.date(as_of.year, 12, 31)


def days_in_year(d: Column) -> Column:
    start = F.trunc(d, "year")
    return F.datediff(F.add_months(start, 12), start)


def weekend_days_in_year(d: Column) -> Column:
    start = F.trunc(d, "year")
    days = F.sequence(start, F.date_sub(F.add_months(start, 12), 1))
    return F.size(F.filter(days, lambda x: F.dayofweek(x).isin(1, 7)))


def parsed_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Every holiday row whose date parses; repeats and revised files kept."""
    return holidays.select(parse_iso_date("date").alias("date")).where(F.col("date").isNotNull())


def leave_spells(leave: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """Absences: a person's days in ``leave`` (``emp_id, date``) with nothing but free days between them.

    Free days are weekends and holidays. A calendar tells how many working days have passed up to each
    date, so two leave days are of one absence if the later one is at most the next working day.
    """
    span = leave.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    holidays = holiday_dates.distinct().withColumn("holiday", F.lit(True))
    works = is_weekday("date") & F.col("holiday").isNull()
    # one row a day: the calendar doesn't grow with the staff
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = days.join(holidays, "date", "left").select("date", works.cast("int").alias("works"))
    calendar = calendar.withColumn("passed", F.sum("works").over(upto))

    by_day = Window.partitionBy("emp_id").orderBy("date")
    placed = leave.select("emp_id", "date").distinct().join(calendar, "date")
    apart = F.col("passed") - F.col("works") > F.lag("passed").over(by_day)
    spells = placed.withColumn("opens", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("spell", F.sum("opens").over(by_day))
    return (
        spells.groupBy("emp_id", "spell")
        .agg(
            F.min("date").alias("first_day"), F.max("date").alias("last_day"),
            F.count(F.lit(1)).alias("leave_days"), F.sum("works").alias("working_days"),
        )
        .drop("spell")
    )


def upcoming_weekday_holidays(holiday_dates: DataFrame, as_of: dt.date) -> Column:
    """Scalar: holiday rows Monday to Friday strictly after ``as_of``, any year, repeats counted."""
    return (
        holiday_dates.where((F.col("date") > F.lit(as_of)) & is_weekday(F.col("date")))
        .agg(F.count(F.lit(1)))
        .scalar()
    )


def working_day_threshold(holiday_dates: DataFrame, as_of: dt.date, share: float) -> Column:
    """Scalar: ``share`` of the year's days minus weekends minus upcoming weekday holidays."""
    d = F.lit(as_of)
    working = days_in_year(d) - weekend_days_in_year(d) - upcoming_weekday_holidays(holiday_dates, as_of)
    return F.lit(share) * working


def working_days_by_date(holiday_dates: DataFrame, days: DataFrame) -> DataFrame:
    """For each ``as_of`` of ``days``: year length, weekend days, upcoming holidays, working days.

    Upcoming holidays per date are a suffix sum over the distinct calendar
    dates, which are few (bounded by the calendar, not by the data).
    """
    weekday_counts = (
        holiday_dates.where(is_weekday(F.col("date")))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    marks = days.select(F.col("as_of").alias("date"), F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("is_day"))
    events = weekday_counts.withColumn("is_day", F.lit(False)).unionByName(marks)
    # Ordered by descending date; the frame holds every date strictly after the current one.
    strictly_later = Window.orderBy(-F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    per_date = (
        events.withColumn("upcoming", F.coalesce(F.sum("n").over(strictly_later), F.lit(0)))
        .where("is_day")
        .select("date", "upcoming")
    )
    d = F.col("date")
    return per_date.select(
        d.alias("as_of"),
        days_in_year(d).cast("int").alias("days_in_year"),
        weekend_days_in_year(d).cast("int").alias("weekend_days"),
        F.col("upcoming").cast("bigint").alias("upcoming_holidays"),
        (days_in_year(d) - weekend_days_in_year(d) - F.col("upcoming")).cast("bigint").alias("working_days"),
    )


def heavy_leave(
    live: DataFrame,
    holiday_dates: DataFrame,
    as_of: dt.date,
    share: float = HEAVY_LEAVE_SHARE,
) -> DataFrame:
    """Employees whose distinct active leave dates exceed ``share`` of the working days.

    The threshold is a scalar subquery, so the report is one plan with no join
    to a one-row table.
    """
    counts = (
        live.where(F.col("status") == ACTIVE)
        .groupBy("emp_id")
        .agg(F.count_distinct("date").cast("int").alias("upcoming_leaves"))
    )
    return counts.where(F.col("upcoming_leaves") > working_day_threshold(holiday_dates, as_of, share))


def remaining_working_dates(holiday_dates: DataFrame, as_of: dt.date) -> DataFrame:
    """Dates after ``as_of`` up to 31 December, Monday to Friday, that are no holiday."""
    spark = holiday_dates.sparkSession
    first = as_of + dt.timedelta(days=1)
    _, last = year_bounds(as_of)
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")
    )
    return spine.where(~is_weekend(F.col("date"))).join(holiday_dates, "date", "left_anti")


def heavy_upcoming_leave(
    live: DataFrame,
    holiday_dates: DataFrame,
    as_of: dt.date,
    share: float = HEAVY_LEAVE_SHARE,
) -> DataFrame:
    """As :func:`heavy_leave`, counting only working dates after ``as_of`` in its year on both sides.

    The working-date set holds at most one year of dates, so broadcasting it is bounded.
    """
    dates = remaining_working_dates(holiday_dates, as_of)
    threshold = F.lit(share) * dates.agg(F.count(F.lit(1))).scalar()
    counts = (
        live.where(F.col("status") == ACTIVE)
        .join(F.broadcast(dates), "date", "left_semi")
        .groupBy("emp_id")
        .agg(F.count_distinct("date").cast("int").alias("upcoming_leaves"))
    )
    return counts.where(F.col("upcoming_leaves") > threshold)


def leaves_taken(live: DataFrame, as_of: dt.date) -> DataFrame:
    """Active live rows dated in ``as_of``'s year per emp_id; repeats, weekends and later dates count."""
    first, last = year_bounds(as_of)
    return (
        live.where((F.col("status") == ACTIVE) & F.col("date").between(F.lit(first), F.lit(last)))
        .groupBy("emp_id")
        .agg(F.count(F.lit(1)).alias("total_leaves_taken"))
    )


def quota_usage(
    live: DataFrame,
    quotas: DataFrame,
    as_of: dt.date,
    limit: float = QUOTA_ALERT_PERCENT,
    match_year: bool = False,
) -> DataFrame:
    """Quota rows whose rounded use this year is strictly above ``limit`` percent.

    By default every quota row of the employee joins, whatever its year; with
    ``match_year`` only rows for ``as_of``'s year do. Leave is aggregated
    before the join, so the join sees one row per employee.
    """
    q = quotas.select("emp_id", "leave_quota", "year")
    if match_year:
        q = q.where(F.col("year") == as_of.year)
    taken = leaves_taken(live, as_of)
    pct = F.round(F.try_divide(F.col("total_leaves_taken"), F.col("leave_quota")) * 100, 2)
    return (
        q.join(taken, "emp_id", "inner")
        .select(
            "emp_id",
            "total_leaves_taken",
            "leave_quota",
            pct.cast("double").alias("percentage_used"),
        )
        .where(F.col("percentage_used") > limit)
    )


def quota_balance(live: DataFrame, quotas_with_files: DataFrame, as_of: dt.date) -> DataFrame:
    """Remaining leave this year: the latest upload's quota minus active days taken."""
    latest = (
        quotas_with_files.where(F.col("year") == as_of.year)
        .groupBy("emp_id")
        .agg(F.max(F.struct("file_time", "leave_quota")).alias("_q"))
        .select("emp_id", F.col("_q.leave_quota").alias("leave_quota"))
    )
    taken = leaves_taken(live, as_of)
    return latest.join(taken, "emp_id", "left").select(
        "emp_id",
        "leave_quota",
        F.coalesce(F.col("total_leaves_taken"), F.lit(0)).cast("bigint").alias("taken"),
        (F.col("leave_quota") - F.coalesce(F.col("total_leaves_taken"), F.lit(0))).cast("bigint").alias("remaining"),
    )


def absences(live: DataFrame, roles: DataFrame, as_of: dt.date) -> DataFrame:
    """Per coming date and designation: people on leave, and all people in post.

    ``live`` has one row per employee and date, ``roles`` one per employee.
    """
    away = (
        live.where((F.col("status") == ACTIVE) & (F.col("date") > F.lit(as_of)))
        .join(roles, "emp_id")
        .groupBy("date", "designation")
        .agg(F.count(F.lit(1)).alias("on_leave"))
    )
    posts = roles.groupBy(F.col("designation").alias("_post")).agg(F.count(F.lit(1)).alias("in_post"))
    return away.join(posts, F.col("designation").eqNullSafe(F.col("_post"))).select(
        "date", "designation", "on_leave", "in_post"
    )
