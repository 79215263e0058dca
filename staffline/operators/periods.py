"""Employment history: daily staging and the type-2 slowly changing dimension.

A day's batch closes every open row of each employee it mentions (the end
becomes the earliest start in the batch), is appended, and the history then
keeps one row per (emp_id, start_date, end_date).

Backfilling many days does not need one job per day. A row's end date can only
change while it is open, and only on a later day on which its employee
appears, so its final key follows from the employee's appearance days alone.
Rows that share a key at any moment keep sharing it, so the row that survives
all daily de-duplications is simply the best row of its final key. Both facts
turn the day-by-day merge into one aggregate, one join and one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.columns import lenient_integer, lenient_decimal, period_date

ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"
PERIOD_KEY = ["emp_id", "start_date", "end_date"]
DESIGNATION_MAX_CHARS = 255
HISTORY_COLUMNS = ["emp_id", "designation", "start_date", "end_date", "salary", "status", "processed_date"]


def period_status(end_date: Column) -> Column:
    """ACTIVE exactly when the period has no end date; a future end is already INACTIVE."""
    return F.when(end_date.isNull(), ACTIVE).otherwise(INACTIVE)


def typed_periods(runs: DataFrame, salary_scale: int = 0) -> DataFrame:
    """Landing rows (with ``run_day``) typed: ids, dates from epoch seconds, salary rounded."""
    return runs.select(
        lenient_integer("emp_id", "bigint").alias("emp_id"),
        F.col("designation"),
        period_date("start_date").alias("start_date"),
        period_date("end_date").alias("end_date"),
        lenient_decimal("salary", 10 + salary_scale, salary_scale).alias("salary"),
        F.col("run_day").alias("processed_date"),
    )


def period_violations(runs: DataFrame) -> DataFrame:
    """Landing lines that cannot identify a period or break the history's length rules."""
    from staffline.operators.quality import reasons, too_long

    return (
        runs.select(
            "file_name",
            "emp_id",
            "designation",
            "start_date",
            "salary",
            F.col("run_day").alias("processed_date"),
            reasons(
                ("emp_id_null", lenient_integer("emp_id", "bigint").isNull()),
                ("designation_too_long", too_long(F.col("designation"), DESIGNATION_MAX_CHARS)),
                ("start_date_null", period_date("start_date").isNull()),
                ("salary_null", lenient_decimal("salary").isNull()),
            ).alias("reasons"),
        )
        .where(F.size("reasons") > 0)
    )


def top_salary_per_period(typed: DataFrame) -> DataFrame:
    """Within each day, one row per period key: highest salary (NULL last), then designation.

    NULL keys compare equal. ``row_number() == 1`` lets Spark cut each group to
    one row before the shuffle.
    """
    order = Window.partitionBy("processed_date", *PERIOD_KEY).orderBy(
        F.desc_nulls_last("salary"), F.asc_nulls_last("designation")
    )
    return (
        typed.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .drop("_rn")
        .withColumn("status", period_status(F.col("end_date")))
        .select(*HISTORY_COLUMNS)
    )


def history_order() -> list[Column]:
    """Which copy of a period the history keeps: top salary, newest load, designation."""
    return [
        F.desc_nulls_last("salary"),
        F.desc("processed_date"),
        F.asc_nulls_last("designation"),
        F.asc("status"),
    ]


def keep_best_per_key(history: DataFrame) -> DataFrame:
    """One row per (emp_id, start_date, end_date), NULLs equal, by :func:`history_order`."""
    order = Window.partitionBy(*PERIOD_KEY).orderBy(*history_order())
    return history.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


# ------------------------------------------------------------ backfill form


def appearances(batches: DataFrame) -> DataFrame:
    """Per employee and load day: the earliest start in that day's batch, then the next appearance.

    ``next_day`` is the employee's next load day; ``next_close`` is the first
    later load day whose batch has a non-NULL start, with that start. Windows
    run over at most one row per employee and day.
    """
    per_day = (
        batches.where(F.col("emp_id").isNotNull())
        .groupBy("emp_id", "processed_date")
        .agg(F.min("start_date").alias("first_start"))
    )
    later_first = Window.partitionBy("emp_id").orderBy(F.desc("processed_date"))
    strictly_later = later_first.rowsBetween(Window.unboundedPreceding, -1)
    closing = F.when(
        F.col("first_start").isNotNull(),
        F.struct(F.col("processed_date").alias("day"), F.col("first_start").alias("end")),
    )
    return per_day.select(
        "emp_id",
        "processed_date",
        "first_start",
        F.min("processed_date").over(strictly_later).alias("next_day"),
        F.min(closing).over(strictly_later).alias("next_close"),
    )


def final_trajectories(batches: DataFrame) -> DataFrame:
    """Every staged row with the end date and status it ends up with, before de-duplication.

    Adds ``closed_on``: the load day on which an open row got its end date.
    """
    apps = appearances(batches).select("emp_id", "processed_date", "next_day", "next_close")
    is_open = F.col("end_date").isNull() & F.col("emp_id").isNotNull()
    fixed = batches.where(~is_open).withColumn("closed_on", F.when(F.col("end_date").isNotNull(), F.col("processed_date")))
    moving = (
        batches.where(is_open)
        .join(apps, ["emp_id", "processed_date"], "left")
        .select(
            "emp_id",
            "designation",
            "start_date",
            F.col("next_close.end").alias("end_date"),
            "salary",
            F.when(F.col("next_day").isNotNull(), F.lit(INACTIVE)).otherwise(F.col("status")).alias("status"),
            "processed_date",
            F.col("next_close.day").alias("closed_on"),
        )
    )
    return fixed.select(*HISTORY_COLUMNS, "closed_on").unionByName(moving)


def merge_history(batches: DataFrame) -> DataFrame:
    """History after merging every staged batch in load-day order into an empty history."""
    return keep_best_per_key(final_trajectories(batches).drop("closed_on")).select(*HISTORY_COLUMNS)


def _fold_step(state: Column, ev: Column) -> Column:
    """One day of the literal delete for a closed period key.

    State: (killed, salary, day). A NULL-salary copy deletes every priced copy
    for good; otherwise only a strictly highest copy survives a day, and a tie
    on the highest salary deletes all tied copies.
    """
    killed = F.coalesce(state["killed"] | ev["has_null"], F.lit(False))
    prev = state["salary"]
    mx = ev["max_salary"]
    single = ev["max_count"] == 1
    new_sal = (
        F.when(killed, F.lit(None))
        .when(mx.isNull(), prev)
        .when(prev.isNull(), F.when(single, mx))
        .when(mx > prev, F.when(single, mx))
        .when(mx == prev, F.lit(None))
        .otherwise(prev)
    )
    new_day = (
        F.when(killed, F.lit(None))
        .when(mx.isNull(), state["day"])
        .when(prev.isNull(), F.when(single, ev["day"]))
        .when(mx > prev, F.when(single, ev["day"]))
        .when(mx == prev, F.lit(None))
        .otherwise(state["day"])
    )
    return F.struct(killed.alias("killed"), new_sal.alias("salary"), new_day.alias("day"))


def merge_history_as_written(batches: DataFrame) -> DataFrame:
    """History under the original value-based delete, which can erase tied periods.

    Only closed rows with emp_id, start, end and salary all set can be deleted;
    they enter their key on the day they close. Per key, the daily deletes are
    a fold over at most one event per day (an aggregate of that day's entries),
    evaluated with ``aggregate`` over the key's sorted day events.
    """
    traj = final_trajectories(batches)
    deletable = (
        F.col("emp_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & F.col("salary").isNotNull()
    )
    keyed = F.col("emp_id").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    kept_always = traj.where(~deletable)
    candidates = traj.where(deletable)
    per_salary = (
        traj.where(keyed)
        .groupBy(*PERIOD_KEY, F.col("closed_on").alias("day"), "salary")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    events = (
        per_salary.groupBy(*PERIOD_KEY, "day")
        .agg(
            F.max(F.when(F.col("salary").isNotNull(), F.struct("salary", "n"))).alias("_top"),
            F.max(F.col("salary").isNull()).alias("has_null"),
        )
        .select(
            *PERIOD_KEY,
            "day",
            F.col("_top.salary").alias("max_salary"),
            F.col("_top.n").alias("max_count"),
            "has_null",
        )
    )
    sal_type = batches.schema["salary"].dataType.simpleString()
    init = F.struct(
        F.lit(False).alias("killed"),
        F.lit(None).cast(sal_type).alias("salary"),
        F.lit(None).cast("date").alias("day"),
    )
    survivors = (
        events.groupBy(*PERIOD_KEY)
        .agg(F.array_sort(F.collect_list(F.struct("day", "max_salary", "max_count", "has_null"))).alias("ev"))
        .select(*PERIOD_KEY, F.aggregate("ev", init, _fold_step).alias("s"))
        .where(F.col("s.salary").isNotNull())
        .select(*PERIOD_KEY, F.col("s.salary").alias("salary"), F.col("s.day").alias("closed_on"))
    )
    kept = candidates.join(survivors, [*PERIOD_KEY, "salary", "closed_on"], "left_semi")
    return kept_always.unionByName(kept).select(*HISTORY_COLUMNS)


def active_intervals(batches: DataFrame) -> DataFrame:
    """For each staged open row, the load days on which it is in the history as ACTIVE.

    Returns ``designation, active_from, active_until`` (until exclusive, NULL
    for still active). An open row stays ACTIVE until its employee appears
    again. Copies of an open key can only meet when the key has no employee or
    no start date; then the history keeps the running best copy, so a copy is
    present from its load day until a better copy arrives.
    """
    apps = appearances(batches)
    seg_window = Window.partitionBy("emp_id").orderBy("processed_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segments = apps.select(
        "emp_id",
        "processed_date",
        "next_day",
        F.count("first_start").over(seg_window).alias("segment"),
    )
    opened = batches.where(F.col("end_date").isNull())
    with_emp = opened.where(F.col("emp_id").isNotNull()).join(segments, ["emp_id", "processed_date"], "left")
    without_emp = opened.where(F.col("emp_id").isNull()).select(
        *opened.columns, F.lit(None).cast("date").alias("next_day"), F.lit(0).cast("bigint").alias("segment")
    )
    rows = with_emp.unionByName(without_emp)
    group = ["emp_id", "start_date", "segment"]
    rank_key = F.struct(
        F.col("salary").isNotNull().alias("priced"),
        F.col("salary").alias("salary"),
        F.col("processed_date").alias("day"),
    )
    running = Window.partitionBy(*group).orderBy("processed_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    best = rows.withColumn("_key", rank_key).withColumn("_best", F.max("_key").over(running))
    leaders = best.where(F.col("_key") == F.col("_best"))
    replaced = Window.partitionBy(*group).orderBy("processed_date")
    return leaders.select(
        "designation",
        F.col("processed_date").alias("active_from"),
        F.least(F.col("next_day"), F.lead("processed_date").over(replaced)).alias("active_until"),
    )


def headcount_upserts(intervals: DataFrame, last_day) -> DataFrame:
    """What each day up to ``last_day`` puts into the headcount report: ``designation, active_employee_count, day``.

    A designation appears on days that change its count, unless nobody is left: it then keeps its last
    one. Intervals become +1/-1 events per (designation, day); aggregation shrinks
    them to at most one row per designation and day before any window.
    """
    counted = intervals.where(
        F.col("designation").isNotNull() & (F.col("active_from") <= F.lit(last_day))
    )
    plus = counted.select("designation", F.col("active_from").alias("day"), F.lit(1).alias("delta"))
    minus = counted.where(
        F.col("active_until").isNotNull() & (F.col("active_until") <= F.lit(last_day))
    ).select("designation", F.col("active_until").alias("day"), F.lit(-1).alias("delta"))
    per_day = plus.unionByName(minus).groupBy("designation", "day").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy("designation").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("designation", F.sum("delta").over(running).alias("active_employee_count"), "day").where("active_employee_count >= 1")


def latest_headcount(upserts: DataFrame) -> DataFrame:
    """The report that upserts of many days leave: the last count of each designation."""
    return upserts.groupBy("designation").agg(F.max_by("active_employee_count", "day").cast("bigint").alias("active_employee_count"))


def upsert_headcount_over_days(intervals: DataFrame, last_day) -> DataFrame:
    """Headcount report after the last day, upserted daily."""
    return latest_headcount(headcount_upserts(intervals, last_day))


def active_headcount(history: DataFrame) -> DataFrame:
    """Rows (not people) with status exactly ACTIVE per designation; NULL designations left out."""
    return (
        history.where((F.col("status") == ACTIVE) & F.col("designation").isNotNull())
        .groupBy("designation")
        .agg(F.count(F.lit(1)).alias("active_employee_count"))
    )


def null_designation_actives(history: DataFrame) -> DataFrame:
    """Active rows that cannot be counted because their designation is NULL."""
    return history.where((F.col("status") == ACTIVE) & F.col("designation").isNull())


def headcount_by_day(history: DataFrame, first_day, last_day) -> DataFrame:
    """Rows covering each day, per designation, reading a row as [start_date, end_date).

    Built from +1/-1 events per (designation, day) and a running sum; the days
    between two events are expanded only where the count is positive.
    """
    rows = history.where(F.col("start_date").isNotNull() & F.col("designation").isNotNull())
    lo, hi_excl = F.lit(first_day), F.date_add(F.lit(last_day), 1)
    start = F.greatest(F.col("start_date"), lo)
    end = F.least(F.coalesce(F.col("end_date"), hi_excl), hi_excl)
    spans = rows.select("designation", start.alias("a"), end.alias("b")).where(F.col("a") < F.col("b"))
    events = (
        spans.select("designation", F.col("a").alias("day"), F.lit(1).alias("delta"))
        .unionByName(spans.select("designation", F.col("b").alias("day"), F.lit(-1).alias("delta")))
        .groupBy("designation", "day")
        .agg(F.sum("delta").alias("delta"))
    )
    w = Window.partitionBy("designation").orderBy("day")
    running = events.select(
        "designation",
        "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("headcount"),
        F.lead("day").over(w).alias("next_day"),
    ).where((F.col("headcount") >= 1) & F.col("next_day").isNotNull())
    return running.select(
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("day"),
        "designation",
        F.col("headcount").cast("bigint").alias("headcount"),
    )


# ------------------------------------------------------------- daily form


def close_open_periods(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Open rows of employees in the batch end at the batch's earliest start and turn INACTIVE."""
    firsts = (
        batch.where(F.col("emp_id").isNotNull())
        .groupBy("emp_id")
        .agg(F.min("start_date").alias("_first"), F.lit(True).alias("_hit"))
    )
    joined = history.join(firsts, "emp_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & F.col("end_date").isNull()
    return joined.select(
        "emp_id",
        "designation",
        "start_date",
        F.when(hit, F.col("_first")).otherwise(F.col("end_date")).alias("end_date"),
        "salary",
        F.when(hit, F.lit(INACTIVE)).otherwise(F.col("status")).alias("status"),
        "processed_date",
    )


def merge_day(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Next history after one day's batch: close, append, keep the best copy per key."""
    closed = close_open_periods(history.select(*HISTORY_COLUMNS), batch)
    return keep_best_per_key(closed.unionByName(batch.select(*HISTORY_COLUMNS)))


def end_employment(history: DataFrame, ended: DataFrame, day) -> DataFrame:
    """Active rows of the people in ``ended`` (``emp_id``) end on ``day``; again one row per period key."""
    theirs = history.join(ended, "emp_id", "left_semi")
    active = F.col("status") == ACTIVE
    closed = theirs.withColumns(
        {
            "end_date": F.when(active, F.lit(day)).otherwise(F.col("end_date")),
            "status": F.when(active, INACTIVE).otherwise(F.col("status")),
        }
    )
    return history.join(ended, "emp_id", "left_anti").unionByName(keep_best_per_key(closed))


def delete_as_written(history: DataFrame) -> DataFrame:
    """The literal delete: priced closed copies lose to a NULL, higher or equal salary."""
    grp = Window.partitionBy(*PERIOD_KEY)
    stats = history.select(
        "*",
        F.max(F.col("salary").isNull().cast("int")).over(grp).alias("_nulls"),
        F.max("salary").over(grp).alias("_top"),
        F.count(F.lit(1)).over(Window.partitionBy(*PERIOD_KEY, "salary")).alias("_same"),
    )
    deletable = (
        F.col("emp_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & F.col("salary").isNotNull()
    )
    loses = (F.col("_nulls") == 1) | (F.col("salary") < F.col("_top")) | (F.col("_same") > 1)
    return stats.where(~(deletable & loses)).select(*HISTORY_COLUMNS)


def merge_day_as_written(history: DataFrame, batch: DataFrame) -> DataFrame:
    closed = close_open_periods(history.select(*HISTORY_COLUMNS), batch)
    return delete_as_written(closed.unionByName(batch.select(*HISTORY_COLUMNS)))


# ---------------------------------------------------------- history views


def open_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("end_date").isNull() & F.col("emp_id").isNotNull())


def current_roles(history: DataFrame) -> DataFrame:
    """One open row per employee: latest start, then top salary, then designation.

    A single aggregate (partial on the map side), so an employee with many
    open rows never lands whole in one task.
    """
    pick = F.min(
        F.struct(
            F.col("start_date").isNull().alias("k1"),
            (-F.unix_date("start_date")).alias("k2"),
            F.col("salary").isNull().alias("k3"),
            (-F.col("salary")).alias("k4"),
            F.col("designation").isNull().alias("k5"),
            F.col("designation").alias("designation"),
            F.col("start_date").alias("start_date"),
            F.col("salary").alias("salary"),
        )
    )
    return (
        open_rows(history)
        .groupBy("emp_id")
        .agg(pick.alias("_p"), F.count(F.lit(1)).alias("open_rows"))
        .select(
            "emp_id",
            F.col("_p.designation").alias("designation"),
            F.col("_p.start_date").alias("start_date"),
            F.col("_p.salary").alias("salary"),
            "open_rows",
        )
    )


def open_period_conflicts(history: DataFrame) -> DataFrame:
    """Employees with two or more open rows, with their distinct designations."""
    return (
        open_rows(history)
        .groupBy("emp_id")
        .agg(
            F.count(F.lit(1)).alias("open_rows"),
            F.count_if(F.col("status") == ACTIVE).alias("active_rows"),
            F.array_sort(F.collect_set("designation")).alias("designations"),
        )
        .where(F.col("open_rows") >= 2)
    )


def turnover(history: DataFrame) -> DataFrame:
    """Per month with a change: people who joined, people who left, and those in post at its end.

    A person joins on their first start and leaves on their last end, unless a row has
    no end. The running total passes one row per month, however many people there are.
    """
    people = (
        history.where(F.col("emp_id").isNotNull())
        .groupBy("emp_id")
        .agg(
            F.min("start_date").alias("joined_on"),
            F.when(F.count_if(F.col("end_date").isNull()) == 0, F.max("end_date")).alias("left_on"),
        )
        .where(F.col("joined_on").isNotNull())
    )
    events = F.array(
        F.struct(F.col("joined_on").alias("on"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(F.col("left_on").alias("on"), F.lit(0).alias("came"), F.lit(1).alias("went")),
    )
    months = (
        people.select(F.inline(events))
        .where(F.col("on").isNotNull())
        .groupBy(F.trunc("on", "month").alias("month"))
        .agg(F.sum("came").alias("joined"), F.sum("went").alias("left"))
    )
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("in_post", F.sum(F.col("joined") - F.col("left")).over(upto))


def career_moves(history: DataFrame) -> DataFrame:
    """How often people go from one role to another, and the mean rise in pay.

    Roles are compared without case and outer spaces. A move is two neighbouring periods of a person in
    different roles; of periods that start on one day the best paid counts.
    """
    role = F.lower(F.trim("designation"))
    periods = history.dropna(subset=["emp_id", "start_date", "designation"]).select("emp_id", "start_date", "salary", role.alias("role"))
    best = F.min(F.struct(F.col("salary").isNull(), (-F.col("salary")).alias("less"), "role", "salary"))
    held = periods.groupBy("emp_id", "start_date").agg(best.alias("best")).select("emp_id", "start_date", "best.role", "best.salary")
    in_order = Window.partitionBy("emp_id").orderBy("start_date")
    before, pay = F.lag("role").over(in_order), F.lag("salary").over(in_order)
    moves = held.withColumns({"from_designation": before, "old_salary": pay}).where("from_designation <> role")
    rise = F.when(F.col("old_salary") > 0, F.col("salary").cast("double") / F.col("old_salary").cast("double") - 1)
    return moves.groupBy("from_designation", F.col("role").alias("to_designation")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("emp_id").alias("people"), F.avg(rise).alias("pay_rise")
    )
