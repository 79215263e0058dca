"""Stored tables that change together.

A run writes its part of each table into a folder of its own and then one record that names
all parts. Readers follow the records, so they see all changes of a run or none, and a run
that stops halfway has changed nothing; the next one writes over its folders. Records are
one file each, which appears whole. One run writes at a time.

A part adds rows to its table, or holds the table ``whole``. Parts of a table that also loses
rows say so in a column ``change`` (``added`` or ``removed``); :func:`net_rows` settles them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "sequence long, day date, amends boolean, parts array<struct<table:string, path:string, whole:boolean>>"
ADDED, REMOVED = "added", "removed"


def create_store(spark: SparkSession, root: str) -> None:
    """A store without any run."""
    spark.createDataFrame([], RECORD).write.json(f"{root}/commits")


def _records(spark: SparkSession, root: str) -> list:
    """One record for each run ever committed, in order."""
    return spark.read.schema(RECORD).json(f"{root}/commits").orderBy("sequence").collect()


def parts_in_effect(spark: SparkSession, root: str, table: str, through: dt.date | None = None) -> list[str]:
    """Folders that make up a table after the run of ``through``, or after the last one.

    A day that ran again replaces its earlier run, and with it those of later days, which had built on that.
    A run that ``amends`` the tables of its day adds to them instead.
    """
    runs: list = []
    for record in _records(spark, root):
        runs = [run for run in runs if run.day < record.day or record.amends] + [record]
    paths: list[str] = []
    for part in (p for run in runs if through is None or run.day <= through for p in run.parts if p.table == table):
        paths = [part.path] if part.whole else [*paths, part.path]
    return paths


def read_table(spark: SparkSession, root: str, table: str, schema: str, through: dt.date | None = None) -> DataFrame:
    """All rows of the parts of a table; none before its first run."""
    paths = parts_in_effect(spark, root, table, through)
    return spark.read.schema(schema).parquet(*[f"{root}/{p}" for p in paths]) if paths else spark.createDataFrame([], schema)


def net_rows(changed: DataFrame) -> DataFrame:
    """The rows left of a table whose parts add and remove some, each as often as it was added beyond removals."""
    columns = [c for c in changed.columns if c != "change"]
    sign = F.when(F.col("change") == ADDED, 1).otherwise(-1)
    left = changed.groupBy(*columns).agg(F.sum(sign).cast("int").alias("_left")).where("_left > 0")
    return left.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_left")))).select(*columns)


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two tables has, with a ``change``; nulls are equal."""
    signed = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)))
    net = signed.groupBy(*new.columns).agg(F.sum("_sign").cast("int").alias("_sign")).where("_sign <> 0")
    rows = net.withColumn("change", F.when(F.col("_sign") > 0, ADDED).otherwise(REMOVED))
    return rows.select(*new.columns, "change", F.explode(F.sequence(F.lit(1), F.abs("_sign")))).drop("col")


@dataclass
class Run:
    """The run of ``day``: writes parts of tables, none of which anyone sees before :meth:`commit`."""

    spark: SparkSession
    root: str
    day: dt.date
    amends: bool = False
    parts: list[tuple[str, str, bool]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.sequence = max((r.sequence for r in _records(self.spark, self.root)), default=0) + 1

    def write(self, rows: DataFrame, table: str, whole: bool = False) -> DataFrame:
        """Write this run's part of a table and return it as stored."""
        path = f"{table}/run={self.sequence}"
        rows.write.mode("overwrite").parquet(f"{self.root}/{path}")
        self.parts.append((table, path, whole))
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{path}")

    def commit(self) -> None:
        record = self.spark.createDataFrame([(self.sequence, self.day, self.amends, self.parts)], RECORD)
        record.coalesce(1).write.mode("append").json(f"{self.root}/commits")
