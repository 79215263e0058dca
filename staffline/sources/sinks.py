"""Writers for the stored tables.

Append-only tables are partitioned by their load day and written with
dynamic partition overwrite, so rerunning a day replaces that day's rows and
nothing else. Mutable tables are written as one snapshot folder per day and
step, never over a folder the plan is reading. Reports are overwritten whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into the partitions it covers, replacing only those partitions.

    The commit is atomic per job: a run stopped midway leaves no partial partition.
    """
    # small days come from one task and give one file; only large ones are split
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_day(df: DataFrame, path: str, column: str, day: dt.date) -> None:
    """Write ``df``, the rows of one day, as that day's partition, also when there are none.

    A dynamic overwrite leaves a partition for which no row comes; a rerun that
    finds nothing must leave the day empty.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={day.isoformat()}")


def snapshot_path(root: str, table: str, day: dt.date, step: str = "final") -> str:
    return f"{root}/{table}/day={day.isoformat()}/step={step}"


def write_snapshot(df: DataFrame, root: str, table: str, day: dt.date, step: str = "final") -> str:
    """Write the state of a mutable table after ``day`` (and ``step``) as its own folder."""
    path = snapshot_path(root, table, day, step)
    df.write.mode("overwrite").parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, table: str, day: dt.date, step: str = "final", schema=None) -> DataFrame:
    """The stored state after ``day``; with a ``schema``, no file is opened to find it."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(snapshot_path(root, table, day, step))


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a report table whole."""
    df.write.mode("overwrite").parquet(path)


def write_csv_report(df: DataFrame, folder: str, year: int) -> str:
    """Replace ``<folder>/<year>`` with one CSV file with a header.

    ``repartition(1)`` rather than ``coalesce(1)`` keeps the upstream stages
    parallel; reports are small by nature (one row per reported employee).
    """
    path = f"{folder.rstrip('/')}/{year}"
    df.repartition(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def write_topic_records(records: DataFrame, path: str, kafka_options: dict[str, str] | None = None) -> None:
    """Publish topic records in one bulk write: to Kafka when options are given, else as JSON lines.

    ``records`` has ``topic`` and ``value`` (and optionally ``key``) columns,
    the shape Spark's Kafka sink takes.
    """
    if kafka_options:
        records.write.format("kafka").options(**kafka_options).save()
    else:
        records.write.mode("overwrite").json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a database table, split into ranges of ``partition_column`` when bounds are given."""
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a staging or report table, keeping its definition (truncate, not drop)."""
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    df.write.jdbc(url, table, mode="append", properties=properties)
