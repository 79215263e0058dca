"""Daily settlement of the workforce over stored tables: periods, strikes and dismissals.

Under one root folder lie ``batches`` (staged periods) and ``messages`` (moderated
chat), each with a partition for every day, and the state after each day:
``periods``, ``ledger`` and ``ladder``, one snapshot a day, with the day's ``strikes``
and the ``roles`` of their holders. A day reads its own
partitions and the state of the day before, so it can be run again. A whole span is
settled at once, person by person, to the same state.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.operators import messages as msg
from staffline.operators import periods as pr
from staffline.operators import strikes as st
from staffline.operators import timelines
from staffline.plans.daily import HISTORY_SCHEMA, LADDER_SCHEMA, LEDGER_SCHEMA
from staffline.plans.inputs import FIRST_DAY, LAST_DAY, moderated, staged_periods
from staffline.session import new_work_dir, use_utc
from staffline.sources import sinks

STATE = {"periods": HISTORY_SCHEMA, "ledger": LEDGER_SCHEMA, "ladder": LADDER_SCHEMA}
STRIKES_SCHEMA = "employee_id bigint, day date, strike_count bigint, last_strike_at timestamp"
BATCH_SCHEMA = T.StructType([*HISTORY_SCHEMA, T.StructField("day", T.DateType())])
MESSAGE_SCHEMA = "sender_id bigint, receiver_id bigint, msg_text string, is_flagged boolean, msg_timestamp timestamp, day date"


def start_state(spark: SparkSession, root: str, day_before: dt.date) -> None:
    """An empty history, ledger and ladder as the state after ``day_before``."""
    for name, schema in STATE.items():
        sinks.write_snapshot(spark.createDataFrame([], schema), root, name, day_before)


def land_inputs(spark: SparkSession, data_dir: str, root: str, first_day: dt.date, last_day: dt.date) -> None:
    """Store the staged periods and moderated messages from the first day on, each day in its own partition."""
    land_periods(spark, data_dir, root, first_day, last_day)
    land_messages(spark, data_dir, root, first_day)


def land_periods(spark: SparkSession, data_dir: str, root: str, first_day: dt.date, last_day: dt.date) -> None:
    staged = staged_periods(spark, data_dir, first_day=first_day, last_day=last_day)
    sinks.replace_partitions(staged.withColumn("day", F.col("processed_date")), f"{root}/batches", ["day"])


def land_messages(spark: SparkSession, data_dir: str, root: str, first_day: dt.date) -> None:
    messages = msg.retained_messages(moderated(spark, data_dir), first_day)
    sinks.replace_partitions(messages.withColumn("day", F.to_date("msg_timestamp")), f"{root}/messages", ["day"])


def stored_messages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/messages")


def settle_day(spark: SparkSession, root: str, day: dt.date, batches: DataFrame, messages: DataFrame) -> None:
    """Settle one day from the stored state of the day before.

    The day's periods join the history; its flagged messages add strikes, at the pay
    that the history then shows; whoever reaches ten strikes leaves that day and is
    forgotten by the ledger. Messages of the day before are no longer needed and go.
    """
    before = day - dt.timedelta(days=1)
    history, ledger, ladder = (
        sinks.read_snapshot(spark, root, name, before, schema=schema) for name, schema in STATE.items()
    )
    batch = batches.where(F.col("day") == F.lit(day)).drop("day")
    sinks.write_snapshot(msg.daily_strike_counts(messages.where(F.col("day") == F.lit(day))), root, "strikes", day)
    counts = sinks.read_snapshot(spark, root, "strikes", day, schema=STRIKES_SCHEMA)

    # people don't affect each other, so the roles of a few need only their own periods
    senders = counts.select(F.col("employee_id").alias("emp_id"))
    theirs = pr.merge_day(history.join(senders, "emp_id", "left_semi"), batch.join(senders, "emp_id", "left_semi"))
    sinks.write_snapshot(pr.current_roles(theirs).select("emp_id", "salary"), root, "roles", day)
    roles = sinks.read_snapshot(spark, root, "roles", day, schema="emp_id bigint, salary decimal(10,0)")

    nobody = counts.select("employee_id").limit(0)
    next_ledger, next_ladder, dismissed = st.settle_day(ledger, ladder, nobody, counts, roles, day)

    def store_history() -> None:
        merged = pr.merge_day(history, batch)
        if not dismissed.isEmpty():
            merged = pr.end_employment(merged, dismissed.select(F.col("employee_id").alias("emp_id")), day)
        sinks.write_snapshot(merged, root, "periods", day)

    # the writes don't depend on each other, so none waits for the last tasks of another
    writes = [
        store_history,
        lambda: sinks.write_snapshot(next_ledger, root, "ledger", day),
        lambda: sinks.write_snapshot(next_ladder, root, "ladder", day),
        lambda: sinks.replace_day(messages.limit(0), f"{root}/messages", "day", before),
    ]
    with ThreadPoolExecutor(len(writes)) as pool:
        for done in [pool.submit(write) for write in writes]:
            done.result()


def settle_span(spark: SparkSession, root: str, last_day: dt.date, messages: DataFrame) -> None:
    """Settle all stored days up to ``last_day`` at once, from an empty history and ledger.

    ``people`` then tells the state after every day. That of the last two days is stored as
    the daily settlement stores it, which can so repeat the last day or go on with the next.
    """
    batches = spark.read.schema(BATCH_SCHEMA).parquet(f"{root}/batches").drop("day")
    counts = msg.daily_strike_counts(messages.where(F.col("day") <= F.lit(last_day)))
    timelines.settle_people(batches, counts).write.mode("overwrite").parquet(f"{root}/people")
    for day in (last_day - dt.timedelta(days=1), last_day):
        restore_day(spark, root, day)


def settled_people(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/people")


def strike_state_on(people: DataFrame, day: dt.date) -> DataFrame:
    """Strikes of everyone who holds some after ``day``."""
    log = timelines.strike_log(people).where(F.col("day") <= F.lit(day))
    last = log.groupBy("employee_id").agg(F.max_by(F.struct("*"), "day").alias("last")).select("last.*").where("not dismissed")
    none = F.lit(None).cast("date").alias("_term")
    return st.after_quiet_days(last.withColumnRenamed("strike_count", "_count").select("*", none), day)


def restore_day(spark: SparkSession, root: str, day: dt.date) -> None:
    """Store the state after ``day`` of a settled span, to settle the next day from it."""
    people = settled_people(spark, root)
    state = strike_state_on(people, day)
    sinks.write_snapshot(timelines.history_on(timelines.history_versions(people), day), root, "periods", day)
    sinks.write_snapshot(st.ledger_of(state), root, "ledger", day)
    sinks.write_snapshot(st.ladder_of(state), root, "ladder", day)


def settle_workforce_days(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
    root: str | None = None,
) -> DataFrame:
    """Employment history after settling every day of the span in order, dismissals included.

    Strikes are counted from stored messages. Those of the whole span are only kept for that; the message
    table gets what the retention of the last day leaves.
    """
    use_utc(spark)
    root = root or new_work_dir(spark, "settlement")
    span = new_work_dir(spark, "settled-messages")
    land_periods(spark, data_dir, root, first_day, last_day)
    land_messages(spark, data_dir, span, first_day)
    messages = stored_messages(spark, span)
    settle_span(spark, root, last_day, messages)
    sinks.replace_partitions(messages.where(F.col("day") >= F.lit(last_day)), f"{root}/messages", ["day"])
    return sinks.read_snapshot(spark, root, "periods", last_day, schema=HISTORY_SCHEMA)
