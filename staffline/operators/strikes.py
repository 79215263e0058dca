"""Strikes: daily settlement of flagged messages into counts, pay cuts and terminations.

Rules for one settled day ``d``:

1. a sender with ``k`` flagged messages that day adds ``k`` strikes and the
   clock moves to the last of those messages;
2. a row whose clock is exactly 30 days old loses one strike and the clock
   restarts at ``d`` (a strike that day prevents this);
3. pay is ``round(base * 0.9**count, 2)`` in exact decimal;
4. at 0 strikes the row goes; at 10 or more the person is terminated on ``d``.

Replaying many days needs no loop. Between two strike days ``d[i-1]`` and
``d[i]`` the count drops by ``floor((d[i] - d[i-1] - 1) / 30)`` but not below
zero, so the count just before adding ``k[i]`` follows a Lindley recursion,
whose closed form is a running sum minus its running minimum. Each employee's
strike days are at most one row per day, so the windows stay small even for
the busiest sender.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.columns import apply_penalty, remove_penalty

COOLDOWN_DAYS = 30
TERMINATION_STRIKES = 10
LADDER_SLOTS = 9
MONEY = "decimal(23,2)"
LEDGER_COLUMNS = ["employee_id", "strike_count", "last_strike_date", "salary", "new_salary"]


def salary_base(roles: DataFrame) -> DataFrame:
    """Base pay per employee from their current role, as decimal(23,2)."""
    return roles.select(F.col("emp_id").alias("employee_id"), F.col("salary").cast(MONEY).alias("salary"))


def strike_days(
    day_counts: DataFrame,
    roles: DataFrame,
    first_day: dt.date,
    as_of: dt.date,
    cooldown: int = COOLDOWN_DAYS,
    limit: int = TERMINATION_STRIKES,
) -> DataFrame:
    """Each employee's days with strikes: the count after the day (``_count``), the termination day
    (``_term``, NULL for none), the last and the next day with strikes (``_last``, ``_next``)."""
    strikes = day_counts.where(F.col("day").between(F.lit(first_day), F.lit(as_of))).join(
        salary_base(roles), "employee_id", "inner"
    )
    by_day = Window.partitionBy("employee_id").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("employee_id")
    gap = F.floor((F.datediff(F.col("day"), F.lag("day").over(by_day)) - 1) / cooldown)
    step = F.coalesce(F.lag("strike_count").over(by_day) - gap, F.lit(0))
    return (
        strikes.withColumn("_step", step)
        .withColumn("_total", F.sum("_step").over(upto))
        .withColumn("_low", F.least(F.min("_total").over(upto), F.lit(0)))
        .withColumn("_count", F.col("_total") - F.col("_low") + F.col("strike_count"))
        .withColumn("_term", F.min(F.when(F.col("_count") >= limit, F.col("day"))).over(whole))
        .withColumn("_last", F.max("day").over(whole))
        .withColumn("_next", F.lead("day").over(by_day))
    )


def replay(
    day_counts: DataFrame,
    roles: DataFrame,
    first_day: dt.date,
    as_of: dt.date,
    cooldown: int = COOLDOWN_DAYS,
    limit: int = TERMINATION_STRIKES,
) -> DataFrame:
    """State of every employee that ever entered the ledger, after settling ``first_day`` .. ``as_of``.

    Columns: employee_id, strike_count, last_strike_at (clock as a timestamp),
    last_strike_day, salary, terminated_on, forgiven_on_last_day.
    """
    walked = strike_days(day_counts, roles, first_day, as_of, cooldown, limit).where(
        F.col("day") == F.coalesce(F.col("_term"), F.col("_last"))
    )
    return after_quiet_days(walked, as_of, cooldown)


def after_quiet_days(walked: DataFrame, as_of: dt.date, cooldown: int = COOLDOWN_DAYS) -> DataFrame:
    """The state on ``as_of`` of people whose last strikes (``day, last_strike_at``) left ``_count`` or ended in ``_term``."""
    quiet = F.floor(F.datediff(F.lit(as_of), F.col("day")) / cooldown)
    forgiven = F.when(F.col("_term").isNull(), F.least(quiet, F.col("_count"))).otherwise(F.lit(0))
    with_forgiven = walked.withColumn("_forgiven", forgiven.cast("bigint"))
    moved = F.col("_forgiven") > 0
    clock_day = F.when(moved, F.date_add(F.col("day"), (F.col("_forgiven") * cooldown).cast("int"))).otherwise(
        F.col("day")
    )
    return with_forgiven.select(
        "employee_id",
        (F.col("_count") - F.col("_forgiven")).cast("bigint").alias("strike_count"),
        F.when(moved, clock_day.cast("timestamp")).otherwise(F.col("last_strike_at")).alias("last_strike_at"),
        clock_day.alias("last_strike_day"),
        "salary",
        F.col("_term").alias("terminated_on"),
        (moved & (clock_day == F.lit(as_of))).alias("forgiven_on_last_day"),
    )


def outcomes(state: DataFrame) -> DataFrame:
    """Per employee: count, clock day, pay after strikes (NULL when terminated), termination day."""
    return state.select(
        "employee_id",
        "strike_count",
        "last_strike_day",
        "salary",
        F.when(F.col("terminated_on").isNull(), apply_penalty("salary", "strike_count")).alias("new_salary"),
        "terminated_on",
    )


def ledger_of(state: DataFrame) -> DataFrame:
    """The strike ledger: employees still holding 1 to 9 strikes."""
    return state.where(F.col("terminated_on").isNull() & (F.col("strike_count") >= 1)).select(
        "employee_id",
        "strike_count",
        F.col("last_strike_at").alias("last_strike_date"),
        "salary",
        apply_penalty("salary", "strike_count").alias("new_salary"),
    )


def ledger_by_day(
    day_counts: DataFrame, roles: DataFrame, first_day: dt.date, as_of: dt.date, cooldown: int = COOLDOWN_DAYS
) -> DataFrame:
    """The strike ledger after each settled day from ``first_day`` to ``as_of``.

    A day with strikes fixes an employee's row until the next one; in between it loses
    a strike every ``cooldown`` days. So each such day is laid out over the days it
    covers, at most ``cooldown`` for each strike held, instead of settling day by day.
    """
    held = strike_days(day_counts, roles, first_day, as_of, cooldown).where(
        F.col("_term").isNull() | (F.col("day") < F.col("_term"))
    )
    until = F.least(
        F.date_sub(F.col("_next"), 1),
        F.date_add(F.col("day"), (F.col("_count") * cooldown - 1).cast("int")),
        F.lit(as_of),
    )
    days = held.withColumn("_day", F.explode(F.sequence(F.col("day"), until)))
    forgiven = F.floor(F.datediff(F.col("_day"), F.col("day")) / cooldown).cast("int")
    return (
        days.withColumn("_forgiven", forgiven)
        .withColumn("_left", (F.col("_count") - F.col("_forgiven")).cast("bigint"))
        .select(
            F.col("_day").alias("day"),
            "employee_id",
            F.col("_left").alias("strike_count"),
            F.when(F.col("_forgiven") > 0, F.date_add(F.col("day"), F.col("_forgiven") * cooldown).cast("timestamp"))
            .otherwise(F.col("last_strike_at"))
            .alias("last_strike_date"),
            "salary",
            apply_penalty("salary", "_left").alias("new_salary"),
        )
    )


def payroll(roles: DataFrame, state: DataFrame) -> DataFrame:
    """Pay of each current employee after the cuts for strikes; terminated people are left out."""
    strikes = state.select(F.col("employee_id").alias("emp_id"), "strike_count", "terminated_on")
    return (
        roles.join(strikes, "emp_id", "left")
        .where(F.col("terminated_on").isNull())
        .select(
            "emp_id",
            "designation",
            F.col("salary").cast(MONEY).alias("salary"),
            F.coalesce(F.col("strike_count"), F.lit(0)).cast("bigint").alias("strike_count"),
        )
        .withColumn("pay", apply_penalty("salary", "strike_count"))
    )


def ladder_slots(salary: Column, count: Column, forgiven_today: Column) -> list[Column]:
    """``sc_k`` = pay after k strikes when the count reaches k, else 0.

    Slots are computed before the day's forgiveness; the slot of the strike
    forgiven that day is NULL until the next run recomputes it.
    """
    slots = []
    for k in range(1, LADDER_SLOTS + 1):
        value = F.when(count >= k, apply_penalty(salary, F.lit(k))).otherwise(F.lit(0).cast(MONEY))
        slots.append(F.when(forgiven_today & (count + 1 == k), F.lit(None).cast(MONEY)).otherwise(value).alias(f"sc_{k}"))
    return slots


def ladder_of(state: DataFrame, salary: Column | None = None) -> DataFrame:
    """One ladder row per ledger row: count, clock date, salary and the nine pay slots."""
    live = state.where(F.col("terminated_on").isNull() & (F.col("strike_count") >= 1))
    pay = salary if salary is not None else F.col("salary")
    return live.select(
        "employee_id",
        F.col("strike_count").cast("int").alias("strike_count"),
        F.col("last_strike_day").alias("last_strike_date"),
        pay.cast(MONEY).alias("salary"),
        *ladder_slots(pay, F.col("strike_count"), F.col("forgiven_on_last_day")),
    )


def rebased_ladder(state_today: DataFrame, state_yesterday: DataFrame) -> DataFrame:
    """Ladder under the original sync, which divides the base pay by 0.9 to the previous count.

    Employees already in the ledger yesterday get ``round(base / 0.9**count_yesterday, 2)``;
    new ones keep the base.
    """
    prev = (
        state_yesterday.where(F.col("terminated_on").isNull() & (F.col("strike_count") >= 1))
        .select("employee_id", F.col("strike_count").alias("_prev_count"))
    )
    joined = state_today.join(prev, "employee_id", "left")
    pay = F.when(F.col("_prev_count").isNotNull(), remove_penalty("salary", "_prev_count")).otherwise(F.col("salary"))
    return ladder_of(joined, pay)


def terminations(state: DataFrame, history: DataFrame) -> DataFrame:
    """Active history rows of terminated people, closed on their termination day."""
    ended = state.where(F.col("terminated_on").isNotNull()).select(
        F.col("employee_id").alias("emp_id"), "terminated_on"
    )
    return (
        history.where(F.col("status") == "ACTIVE")
        .join(ended, "emp_id", "inner")
        .select(
            "emp_id",
            "designation",
            "start_date",
            F.col("terminated_on").alias("end_date"),
            "salary",
            F.lit("INACTIVE").alias("status"),
        )
    )


# ------------------------------------------------------------- daily form


def settle_day(
    ledger: DataFrame,
    ladder: DataFrame,
    terminated: DataFrame,
    day_counts: DataFrame,
    roles: DataFrame,
    as_of: dt.date,
    cooldown: int = COOLDOWN_DAYS,
    limit: int = TERMINATION_STRIKES,
    rebase: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One day's settlement: next (ledger, ladder, newly terminated employee ids).

    ``terminated`` holds ``employee_id`` of people terminated earlier; they are skipped.
    """
    today = (
        day_counts.where(F.col("day") == F.lit(as_of))
        .join(terminated, "employee_id", "left_anti")
        .join(salary_base(roles), "employee_id", "inner")
        .select("employee_id", F.col("strike_count").alias("k"), F.col("last_strike_at").alias("t"), F.col("salary").alias("s"))
    )
    merged = ledger.select("employee_id", "strike_count", "last_strike_date", "salary").join(today, "employee_id", "full")
    counted = merged.select(
        "employee_id",
        (F.coalesce(F.col("strike_count"), F.lit(0)) + F.coalesce(F.col("k"), F.lit(0))).cast("bigint").alias("strike_count"),
        F.coalesce(F.col("t"), F.col("last_strike_date")).alias("last_strike_date"),
        F.when(F.col("k").isNotNull(), F.col("s")).otherwise(F.col("salary")).alias("salary"),
    )
    due = F.to_date("last_strike_date") == F.date_sub(F.lit(as_of), cooldown)
    cooled = counted.select(
        "employee_id",
        F.when(due, F.col("strike_count") - 1).otherwise(F.col("strike_count")).alias("strike_count"),
        F.when(due, F.lit(as_of).cast("timestamp")).otherwise(F.col("last_strike_date")).alias("last_strike_date"),
        "salary",
        due.alias("_due"),
    )
    next_ledger = cooled.where((F.col("strike_count") >= 1) & (F.col("strike_count") < limit)).select(
        "employee_id",
        "strike_count",
        "last_strike_date",
        "salary",
        apply_penalty("salary", "strike_count").alias("new_salary"),
    )
    newly_terminated = cooled.where(F.col("strike_count") >= limit).select("employee_id")

    old = ladder.select("employee_id", F.col("strike_count").alias("_old_count"), F.col("salary").alias("_old_salary"))
    synced = cooled.join(old, "employee_id", "left")
    if rebase:
        pay = F.when(F.col("_old_count").isNotNull(), remove_penalty("salary", "_old_count")).otherwise(F.col("salary"))
    else:
        pay = F.col("salary")
    # ladder slots use the count before forgiveness
    before = F.when(F.col("_due"), F.col("strike_count") + 1).otherwise(F.col("strike_count"))
    next_ladder = (
        synced.where((F.col("strike_count") >= 1) & (F.col("strike_count") < limit))
        .select(
            "employee_id",
            F.col("strike_count").cast("int").alias("strike_count"),
            F.to_date("last_strike_date").alias("last_strike_date"),
            pay.cast(MONEY).alias("salary"),
            *[
                F.when(F.col("_due") & (before == k), F.lit(None).cast(MONEY))
                .otherwise(F.when(before >= k, apply_penalty(pay, F.lit(k))).otherwise(F.lit(0).cast(MONEY)))
                .alias(f"sc_{k}")
                for k in range(1, LADDER_SLOTS + 1)
            ],
        )
    )
    return next_ledger, next_ladder, newly_terminated
