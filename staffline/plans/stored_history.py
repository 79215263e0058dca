"""Employment history in storage: as rows with the days on which they were there, and as each day's changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import periods as pr
from staffline.operators import timelines
from staffline.plans.inputs import staged_periods
from staffline.session import materialize
from staffline.sources import commits, sinks


def after(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The history after ``day`` of a merged span."""
    return timelines.history_on(spark.read.parquet(f"{root}/versions"), day)


def merge_changes(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows that a day's periods add to the history and remove from it; only people in the batch are read."""
    people = batch.select("emp_id").distinct()
    theirs = history.join(people, history["emp_id"].eqNullSafe(people["emp_id"]), "left_semi").select(*pr.HISTORY_COLUMNS)
    return commits.differences(theirs, pr.merge_day(theirs, batch))


def history_as_of(changes: DataFrame, day: dt.date) -> DataFrame:
    """The history after ``day``, read back from its stored changes."""
    return commits.net_rows(changes.where(F.col("run_day") <= F.lit(day)).drop("run_day"))


def merge_day_again(spark: SparkSession, data_dir: str, root: str, day: dt.date) -> None:
    """Merge a day's files once more into the history of the day before; its stored changes are replaced."""
    path = f"{root}/period_changes"
    changes = spark.read.parquet(path)
    batch = materialize(staged_periods(spark, data_dir, first_day=day, last_day=day))
    again = merge_changes(history_as_of(changes, day - dt.timedelta(days=1)), batch)
    sinks.replace_day(materialize(again.withColumn("run_day", F.lit(day))), path, "run_day", day)
