"""Strikes settled from the message table while the moderation stream fills it.

A day is complete once a message of a later day has come. It then gets its ledger, as rows of
its own in the ledger table. A message that comes after that counts on its own day all the same:
the next settlement counts that day anew and writes the ledgers from it on again.

Under one root lie ``messages``, ``strikes`` (of each person and day) and ``ledger``. A ledger
row without an employee says that the day is settled, and with which batch of the stream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import messages as msg
from staffline.operators import strikes as st
from staffline.sources import sinks
from staffline.streaming.message_table import SCHEMA as MESSAGES
from staffline.streaming.message_table import create_message_table

STRIKES = "employee_id bigint, strike_count bigint, last_strike_at timestamp, day date"
LEDGER = (
    "employee_id bigint, strike_count bigint, last_strike_date timestamp, salary decimal(23,2), new_salary decimal(23,2), "
    "batch_id bigint, day date"
)


def create_tables(spark: SparkSession, root: str) -> None:
    """Empty tables, where there are none yet."""
    create_message_table(spark, f"{root}/messages")
    for name, schema in (("strikes", STRIKES), ("ledger", LEDGER)):
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy("day").parquet(f"{root}/{name}")


def settle_through(spark: SparkSession, root: str, roles: DataFrame, first_day: dt.date, last_day: dt.date, batch_id: int) -> None:
    """Settle the days up to ``last_day`` with the messages stored up to ``batch_id``."""
    stored = spark.read.schema(MESSAGES).parquet(f"{root}/messages")
    _settle(spark, root, stored, roles, first_day, last_day, batch_id)


def _settle(
    spark: SparkSession, root: str, stored: DataFrame, roles: DataFrame, first_day: dt.date, last_day: dt.date, batch_id: int
) -> None:
    """Only days with new messages are counted, and only ledgers from the first of them on are written.

    The same call twice leaves the same tables. ``stored`` is the message table as the stream wrote it, listed once.
    """
    settled = spark.read.schema(LEDGER).parquet(f"{root}/ledger").where("employee_id is null")
    done, known = settled.agg(F.max("day"), F.max("batch_id")).first()
    since = done + dt.timedelta(days=1) if done else first_day
    last_day = max(last_day, done or last_day)

    new = (F.col("batch_id") > F.lit(-1 if known is None else known)) | (F.col("day") >= F.lit(since))
    span = F.col("day").between(F.lit(first_day), F.lit(last_day))
    days = sorted(row.day for row in stored.where(new & span).select("day").distinct().collect())
    start = min([*days, since])
    if start > last_day:
        return
    sinks.replace_partitions(msg.daily_strike_counts(stored.where(F.col("day").isin(days))), f"{root}/strikes", ["day"])

    counts = spark.read.schema(STRIKES).parquet(f"{root}/strikes")
    ledgers = st.ledger_by_day(counts, roles, first_day, last_day).where(F.col("day") >= F.lit(start))
    marks = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(last_day))).alias("day"))
    rows = ledgers.unionByName(marks, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    sinks.replace_partitions(rows, f"{root}/ledger", ["day"])


def settle_with_stream(spark: SparkSession, root: str, roles: DataFrame, first_day: dt.date, last_day: dt.date) -> Callable[[int], None]:
    """What the moderation stream is to do after each batch: settle the days that its messages complete.

    ``roles`` gives the pay that strikes cut. Days after ``last_day`` are left alone.
    """
    create_tables(spark, root)

    def settle(batch_id: int) -> None:
        stored = spark.read.schema(MESSAGES).parquet(f"{root}/messages")
        latest = stored.where(F.col("batch_id") == batch_id).agg(F.max("day")).first()[0]
        if latest and latest > first_day:
            _settle(spark, root, stored, roles, first_day, min(latest - dt.timedelta(days=1), last_day), batch_id)

    return settle


def ledger_on(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The ledger after a settled day."""
    rows = spark.read.schema(LEDGER).parquet(f"{root}/ledger")
    return rows.where((F.col("day") == F.lit(day)) & F.col("employee_id").isNotNull()).select(*st.LEDGER_COLUMNS)
