"""Employment and strikes of each person, settled for many days at once.

People don't affect each other. So a person's events (the periods that a day brings, then
the strikes of that day) are put in order and folded into one state, and a whole span of
days takes one shuffle instead of one job for each day. The fold notes from which day to
which each row was in the history and what each day's strikes left, so the history and the
ledger after any day can be read from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.operators.periods import ACTIVE, HISTORY_COLUMNS, INACTIVE
from staffline.operators.strikes import COOLDOWN_DAYS, MONEY, TERMINATION_STRIKES

# Copies of one period sort together, the one to keep first: top salary, newest load, designation.
PERIOD = (
    "start_date date, end_date date, unpaid boolean, less_salary {money}, older int, untitled boolean, "
    "designation string, status string, since date"
)
STRIKE = f"day date, strike_count bigint, last_strike_at timestamp, salary {MONEY}, dismissed boolean"
#: Rows without an employee never change but for better copies, so each of their periods is settled alone.
PERSON = ["emp_id", "_start", "_end"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _best_copies(rows: Column) -> Column:
    """One row for each period, nulls equal."""
    def is_first(ordered: Column) -> Callable[[Column, Column], Column]:
        def check(row: Column, i: Column) -> Column:
            before = F.get(ordered, i - 1)
            alike = before["start_date"].eqNullSafe(row["start_date"]) & before["end_date"].eqNullSafe(row["end_date"])
            return (i == 0) | ~alike
        return check

    return let(F.array_sort(rows), lambda ordered: F.filter(ordered, is_first(ordered)))


def _with_rows(state: Column, rows: Column, day: Column, **fields: Column) -> Column:
    """The state with other history rows; those that it loses are noted with their last day."""
    gone = F.transform(F.array_except(state["rows"], rows), lambda r: F.struct(r.alias("row"), day.alias("until")))
    return F.struct(
        rows.alias("rows"), F.concat(state["past"], gone).alias("past"),
        *[fields.get(c, state[c]).alias(c) for c in ("strike_count", "last_strike_at", "strikes")],
    )


def _after_periods(state: Column, event: Column) -> Column:
    """Open rows end at the earliest start of the day's periods, which then join the history."""
    def close(row: Column) -> Column:
        changes = event["closes"] & row["end_date"].isNull() & (event["first"].isNotNull() | (row["status"] != INACTIVE))
        closed = row.withField("end_date", event["first"]).withField("status", F.lit(INACTIVE)).withField("since", event["day"])
        return F.when(changes, closed).otherwise(row)

    rows = _best_copies(F.concat(F.transform(state["rows"], close), event["periods"]))
    return let(rows, lambda kept: _with_rows(state, kept, event["day"]))


def _after_strikes(state: Column, event: Column, cooldown: int, limit: int) -> Column:
    """Strikes of someone in post add to those not yet forgiven; at the limit the person leaves that day."""
    day = event["day"]
    open_rows = F.filter(state["rows"], lambda r: r["end_date"].isNull())
    # the current role: latest start, then top salary
    role = F.array_min(
        F.transform(open_rows, lambda r: F.struct(r["start_date"].isNull().alias("a"), (-F.unix_date(r["start_date"])).alias("b"), r["unpaid"], r["less_salary"]))
    )
    forgiven = F.floor((F.datediff(day, F.to_date(state["last_strike_at"])) - 1) / cooldown)
    left = F.greatest(state["strike_count"] - F.coalesce(forgiven, F.lit(0)), F.lit(0))

    def dismiss(row: Column) -> Column:
        ended = row.withField("end_date", day).withField("status", F.lit(INACTIVE)).withField("since", day)
        return F.when(row["status"] == ACTIVE, ended).otherwise(row)

    def settled(new: Column) -> Column:
        count, dismissed = new["count"], new["count"] >= limit
        entry = F.struct(
            day.alias("day"), count.alias("strike_count"), event["at"].alias("last_strike_at"),
            (-new["role"]["less_salary"]).cast(MONEY).alias("salary"), dismissed.alias("dismissed"),
        )
        rows = F.when(dismissed, _best_copies(F.transform(state["rows"], dismiss))).otherwise(state["rows"])
        fields = {
            "strike_count": F.when(dismissed, F.lit(0)).otherwise(count).cast("bigint"),
            "last_strike_at": F.when(~dismissed, event["at"]),
            "strikes": F.concat(state["strikes"], F.array(entry)),
        }
        return let(rows, lambda kept: _with_rows(state, kept, day, **fields))

    outcome = F.struct((left + event["strikes"]).cast("bigint").alias("count"), role.alias("role"))
    return F.when(role.isNull(), state).otherwise(let(outcome, settled))


def settle_people(
    batches: DataFrame, day_counts: DataFrame | None = None, cooldown: int = COOLDOWN_DAYS, limit: int = TERMINATION_STRIKES
) -> DataFrame:
    """Each person's history after all days: ``rows`` still there, ``past`` ones, and what their ``strikes`` led to.

    ``batches`` are staged periods, ``day_counts`` the strikes of each person and day. A person's events of one
    day number two at most, so nobody's grow beyond the days settled, but for people with many periods.
    """
    period = PERIOD.format(money=batches.schema["salary"].dataType.simpleString())
    row = F.struct(
        "start_date", "end_date", F.col("salary").isNull().alias("unpaid"),
        (-F.col("salary")).cast(batches.schema["salary"].dataType).alias("less_salary"), (-F.unix_date("processed_date")).alias("older"),
        F.col("designation").isNull().alias("untitled"), "designation", "status", F.col("processed_date").alias("since"),
    )
    nobody = F.col("emp_id").isNull()
    events = (
        batches.withColumns({"_start": F.when(nobody, F.col("start_date")), "_end": F.when(nobody, F.col("end_date"))})
        .groupBy(*PERSON, F.col("processed_date").alias("day"))
        .agg(F.collect_list(row).alias("periods"), F.min("start_date").alias("first"))
        .select(*PERSON, F.struct(
            "day", F.lit(0).alias("part"), "periods", "first", F.col("emp_id").isNotNull().alias("closes"),
            F.lit(0).cast("bigint").alias("strikes"), F.lit(None).cast("timestamp").alias("at"),
        ).alias("event"))
    )
    if day_counts is not None:
        none = F.lit(None).cast("date")
        events = events.unionByName(day_counts.select(
            F.col("employee_id").alias("emp_id"), none.alias("_start"), none.alias("_end"),
            F.struct(
                "day", F.lit(1).alias("part"), F.array().cast(f"array<struct<{_ddl(period)}>>").alias("periods"), none.alias("first"),
                F.lit(False).alias("closes"), F.col("strike_count").alias("strikes"), F.col("last_strike_at").alias("at"),
            ).alias("event"),
        ))
    start = F.struct(
        F.array().cast(f"array<struct<{_ddl(period)}>>").alias("rows"),
        F.array().cast(f"array<struct<row:struct<{_ddl(period)}>,until:date>>").alias("past"),
        F.lit(0).cast("bigint").alias("strike_count"), F.lit(None).cast("timestamp").alias("last_strike_at"),
        F.array().cast(f"array<struct<{_ddl(STRIKE)}>>").alias("strikes"),
    )

    def step(state: Column, event: Column) -> Column:
        return F.when(event["part"] == 0, _after_periods(state, event)).otherwise(_after_strikes(state, event, cooldown, limit))

    folded = events.groupBy(*PERSON).agg(F.array_sort(F.collect_list("event")).alias("events"))
    state = F.aggregate("events", start, step).alias("state")
    return folded.select("emp_id", state).select("emp_id", "state.rows", "state.past", "state.strikes")


def _ddl(fields: str) -> str:
    """Fields of a table as those of a struct."""
    return ", ".join(field.replace(" ", ":", 1) for field in fields.split(", "))


def history_versions(people: DataFrame) -> DataFrame:
    """Every row that the history ever held after a day, with the day that added it (``added_on``) and the day that
    removed it (``removed_on``, null if it is still there)."""
    still = F.transform("rows", lambda r: F.struct(r.alias("row"), F.lit(None).cast("date").alias("until")))
    flat = people.select("emp_id", F.inline(F.concat(still, "past")))
    return flat.where("until is null or until > row.since").select(
        "emp_id", "row.designation", "row.start_date", "row.end_date",
        (-F.col("row.less_salary")).cast(flat.select("row.less_salary").schema[0].dataType).alias("salary"), "row.status",
        F.date_from_unix_date(-F.col("row.older")).alias("processed_date"),
        F.col("row.since").alias("added_on"), F.col("until").alias("removed_on"),
    )


def history_on(versions: DataFrame, day: dt.date) -> DataFrame:
    """The history as it was after ``day``."""
    there = (F.col("added_on") <= F.lit(day)) & (F.col("removed_on").isNull() | (F.col("removed_on") > F.lit(day)))
    return versions.where(there).select(*HISTORY_COLUMNS)


def changes(versions: DataFrame) -> DataFrame:
    """What each day added to the history and removed from it: ``run_day, change`` and the row."""
    both = F.array(
        F.struct(F.col("added_on").alias("run_day"), F.lit("added").alias("change")),
        F.struct(F.col("removed_on").alias("run_day"), F.lit("removed").alias("change")),
    )
    return versions.select(F.inline(both), *HISTORY_COLUMNS).where("run_day is not null")


def strike_log(people: DataFrame) -> DataFrame:
    """What each day's strikes left: ``employee_id, day, strike_count, last_strike_at, salary, dismissed``."""
    return people.select(F.col("emp_id").alias("employee_id"), F.inline("strikes"))
