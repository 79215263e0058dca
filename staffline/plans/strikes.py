"""Strike jobs: settlement of the span, ladder, terminations, retention and replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import messages as msg
from staffline.operators import periods as pr
from staffline.operators import strikes as st
from staffline.plans.inputs import FIRST_DAY, LAST_DAY, history, loaded_people, moderated, strike_inputs, strike_state
from staffline.session import materialize


def strike_day(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """The strike ledger after settling every day of the span in order."""
    return st.ledger_of(strike_state(spark, data_dir, as_of))


def strike_ladder(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Pay after each possible strike count, per ledger row, after the last settled day."""
    return st.ladder_of(strike_state(spark, data_dir, as_of))


def strike_day_rebase(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Ladder under the original sync that rebases pay on the previous day's count."""
    counts, roles = (materialize(part) for part in strike_inputs(spark, data_dir))
    today = st.replay(counts, roles, FIRST_DAY, as_of)
    yesterday = st.replay(counts, roles, FIRST_DAY, as_of - dt.timedelta(days=1))
    return st.rebased_ladder(today, yesterday)


def strike_terminations(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """History rows closed because their holder reached ten strikes."""
    periods = materialize(history(spark, data_dir))
    counts = msg.daily_strike_counts(moderated(spark, data_dir))
    return st.terminations(st.replay(counts, pr.current_roles(periods), FIRST_DAY, as_of), periods)


def strike_ledger_by_day(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """The strike ledger after each settled day, to audit a settlement without replaying it."""
    counts, roles = strike_inputs(spark, data_dir)
    return st.ledger_by_day(counts, roles, FIRST_DAY, as_of)


def payroll_register(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """What each current employee is to be paid after the cuts for strikes."""
    counts, roles = strike_inputs(spark, data_dir)
    roles = materialize(roles)
    paid = st.payroll(roles, st.replay(counts, roles, FIRST_DAY, as_of))
    names = loaded_people(spark, data_dir).select("emp_id", "name")
    return paid.join(names, "emp_id", "left").select("emp_id", "name", "designation", "salary", "strike_count", "pay")


def strike_replay(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Count, pay and termination day per employee after the span, in one pass."""
    return st.outcomes(strike_state(spark, data_dir, as_of))


def message_retention(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Messages left after the retention purge of the last settled day."""
    return msg.retained_messages(moderated(spark, data_dir), as_of)


def retry_strike_corrections(spark: SparkSession, data_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """People with strikes for messages that were sent again: their outcome, and the one with each message counted once."""
    counts = materialize(msg.strikes_with_resends(moderated(spark, data_dir)).where(F.col("day").between(F.lit(FIRST_DAY), F.lit(as_of))))
    roles = materialize(pr.current_roles(history(spark, data_dir)))
    extra = counts.groupBy("employee_id").agg(F.sum(F.col("strike_count") - F.col("sent_once")).alias("extra_strikes")).where("extra_strikes > 0")
    once = counts.select("employee_id", "day", F.col("sent_once").alias("strike_count"), "last_strike_at")

    def settled(strikes: DataFrame, prefix: str) -> DataFrame:
        outcome = st.outcomes(st.replay(strikes, roles, FIRST_DAY, as_of))
        return outcome.select("employee_id", *[F.col(c).alias(prefix + c) for c in ("strike_count", "new_salary", "terminated_on")])

    both = extra.join(settled(counts.drop("sent_once"), ""), "employee_id").join(settled(once, "true_"), "employee_id")
    return both.select(
        "employee_id", "extra_strikes", "strike_count", "true_strike_count", "new_salary", "true_new_salary", "terminated_on", "true_terminated_on"
    )
