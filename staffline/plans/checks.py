"""Checks across the stored tables: unknown ids, repeated keys, and what became of every landing line."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import leave as lv
from staffline.operators import messages as msg
from staffline.operators import periods as pr
from staffline.operators import quality
from staffline.operators import yearly as yr
from staffline.plans import daily
from staffline.plans.inputs import FIRST_DAY, LAST_DAY, daily_runs, history, leave_runs, live_leave, loaded_employees, staged_periods, table
from staffline.session import new_work_dir
from staffline.sources import feeds, sinks


def newest_upload(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return feeds.newest_file_rows(table(spark, data_dir, feed))


def unknown_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids that occur in history, quotas, leave or messages but not in the employee table."""
    messages = msg.parse_records(table(spark, data_dir, "message_records"))
    people = F.array_distinct(F.array("sender_id", "receiver_id"))
    uses = {
        "period_rows": history(spark, data_dir).select("emp_id"),
        "quota_rows": yr.quotas_to_write(newest_upload(spark, data_dir, "quota_feed")).select("emp_id"),
        "leave_rows": lv.stored_leave(leave_runs(spark, data_dir), LAST_DAY).select("emp_id"),
        "message_rows": messages.select(F.explode(people).alias("emp_id")),
    }
    return quality.unknown_ids(uses, loaded_employees(spark, data_dir), "emp_id")


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the employee, quota, holiday and live leave tables that two or more rows hold."""
    keyed = {
        "employees": (loaded_employees(spark, data_dir), {"emp_id": "emp_id", "date": "processed_date"}),
        "quotas": (yr.quotas_to_write(newest_upload(spark, data_dir, "quota_feed")), {"emp_id": "emp_id", "year": "year"}),
        "holidays": (yr.holidays_to_write(newest_upload(spark, data_dir, "holiday_feed")), {"date": "date"}),
        "leave": (live_leave(spark, data_dir), {"emp_id": "emp_id", "date": "date"}),
    }
    types = {"emp_id": "bigint", "date": "date", "year": "int"}
    parts = [
        quality.repeated_keys(rows, list(key.values())).select(
            F.lit(name).alias("table_name"),
            *[(F.col(key[c]) if c in key else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
            "row_count",
            "distinct_rows",
        )
        for name, (rows, key) in keyed.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_reconciliation(
    spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY, root: str | None = None
) -> DataFrame:
    """What became of each day's landing lines: ``late`` ones no run read, others are ``stored``, ``rejected`` or ``merged``.

    Each is counted where it ended up: stored and rejected rows in the tables that the loads wrote,
    merged ones as lines beyond the first with a key that the load keeps once.
    """
    root = root or new_work_dir(spark, "reconciliation")
    daily.load_employees_span(spark, data_dir, root, first_day, last_day)
    daily.load_leave_span(spark, data_dir, root, first_day, last_day)
    sinks.replace_partitions(staged_periods(spark, data_dir, first_day=first_day, last_day=last_day), f"{root}/batches", ["processed_date"])

    def counted(rows: DataFrame, day: str, feed: str, column: str) -> DataFrame:
        return rows.groupBy(F.col(day).alias("run_day"), F.lit(feed).alias("feed")).agg(F.count(F.lit(1)).alias(column))

    def surplus(rows: DataFrame, key: list[str], feed: str) -> DataFrame:
        same = rows.groupBy("run_day", *key).agg((F.count(F.lit(1)) - 1).alias("more"))
        return same.groupBy("run_day", F.lit(feed).alias("feed")).agg(F.sum("more").alias("merged"))

    def stored(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{root}/{name}")

    parts = []
    for feed in feeds.DAILY_FEEDS:
        landed = feeds.with_file_day(table(spark, data_dir, feed), first_day, last_day)
        parts += [counted(landed, "run_day", feed, "received"), counted(landed.where(feeds.is_late()), "run_day", feed, "late")]
    parts.append(counted(stored("employees", "processed_date date"), "processed_date", "staff_feed", "stored"))
    parts.append(counted(stored("employee_quarantine", "processed_date date"), "processed_date", "staff_feed", "rejected"))
    parts.append(counted(stored("batches", "processed_date date"), "processed_date", "period_feed", "stored"))
    periods = pr.typed_periods(daily_runs(spark, data_dir, "period_feed", first_day, last_day))
    parts.append(surplus(periods.withColumnRenamed("processed_date", "run_day"), pr.PERIOD_KEY, "period_feed"))
    # rows that a change of year moved were stored by an earlier run
    tables = (("leave", "loaded"), ("leave_archive", "late"))
    written = reduce(DataFrame.unionByName, [stored(name, "part string, run_day date").where(F.col("part") == part).select("run_day") for name, part in tables])
    parts.append(counted(written, "run_day", "leave_feed", "stored"))
    leave = leave_runs(spark, data_dir, first_day, last_day)
    parts.append(counted(leave.where("date is null"), "run_day", "leave_feed", "rejected"))
    current = leave.where(~lv.is_past_year(F.col("date"), F.col("run_day")))
    parts.append(surplus(current, ["emp_id", "date"], "leave_feed"))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    columns = ["received", "late", "stored", "rejected", "merged"]
    return together.groupBy("run_day", "feed").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])
