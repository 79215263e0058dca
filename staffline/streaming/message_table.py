"""The message table that the moderation stream fills, and its compaction.

The stream leaves a few files for every batch and day. Compaction rewrites the days that
are over into large files beside them, then adds one record that says up to which batch
these hold the messages of which days. Readers go by the last record: before it appears
they read the small files, after it the large ones, and never both. The stream goes on
meanwhile, and what it adds to a compacted day later is read from its own files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staffline.operators.messages import MESSAGE_COLUMNS

MESSAGES = "sender_id bigint, receiver_id bigint, msg_text string, is_flagged boolean, msg_timestamp timestamp, day date"
SCHEMA = f"{MESSAGES}, batch_id bigint"
RECORD = "sequence bigint, through_batch bigint, before_day date, days array<struct<day:date, path:string>>"
#: Messages of a day that share a file once it is compacted.
FILE_ROWS = 1_000_000


def create_message_table(spark: SparkSession, path: str) -> None:
    """An empty message table, where there is none yet."""
    spark.createDataFrame([], SCHEMA).write.mode("ignore").partitionBy("day", "batch_id").parquet(path)
    spark.createDataFrame([], RECORD).write.mode("ignore").json(f"{path}_compactions")


def _last_compaction(spark: SparkSession, path: str) -> Row | None:
    return spark.read.schema(RECORD).json(f"{path}_compactions").orderBy(F.desc("sequence")).first()


def _fresh(spark: SparkSession, path: str, last: Row | None) -> DataFrame:
    """Messages that only the stream's own files hold; the condition names partitions, so no other file is opened."""
    messages = spark.read.schema(SCHEMA).parquet(path)
    if last is None:
        return messages
    return messages.where((F.col("day") >= F.lit(last.before_day)) | (F.col("batch_id") > F.lit(last.through_batch)))


def _compacted(spark: SparkSession, path: str, last: Row | None, wanted: set[dt.date] | None = None) -> DataFrame | None:
    """Messages that earlier compactions rewrote, of all days or the wanted ones; None if there are no such files."""
    paths = [f"{path}_compacted/{d.path}" for d in (last.days if last else []) if wanted is None or d.day in wanted]
    if not paths:
        return None
    return spark.read.option("basePath", f"{path}_compacted").schema(MESSAGES).parquet(*paths)


def message_table(spark: SparkSession, path: str, *more: str | Column) -> DataFrame:
    """Every message of the table once, with ``more`` columns if asked for (``day``, or the file's ``_metadata``)."""
    last = _last_compaction(spark, path)
    columns = [*MESSAGE_COLUMNS, *more]
    fresh, old = _fresh(spark, path, last).select(columns), _compacted(spark, path, last)
    return fresh.unionByName(old.select(columns)) if old else fresh


def files_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The messages of each day, and how many files a reader opens for them."""
    held = message_table(spark, path, "day", F.col("_metadata.file_path").alias("file"))
    per_file = held.groupBy("day", "file").agg(F.count(F.lit(1)).alias("messages"))
    return per_file.groupBy("day").agg(F.sum("messages").alias("messages"), F.count("file").alias("files"))


def last_finished_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last batch that the stream has stored whole, as its checkpoint says; -1 before the first."""
    files = spark.read.format("binaryFile").load(f"{checkpoint}/commits")
    number = F.regexp_extract("path", "/([0-9]+)$", 1).try_cast("bigint")
    return files.agg(F.coalesce(F.max(number), F.lit(-1))).first()[0]


def compact(spark: SparkSession, path: str, through_batch: int) -> list[dt.date]:
    """Rewrite the days before the table's latest one into files of a million messages; returns the days rewritten.

    ``through_batch`` is the last batch that is stored whole. A day is rewritten only if it has messages that no
    earlier compaction took, so a second call in a row changes nothing. A call that stops before
    it has written its record leaves readers with the files they had.
    """
    last = _last_compaction(spark, path)
    latest = spark.read.schema(SCHEMA).parquet(path).where(F.col("batch_id") <= F.lit(through_batch)).agg(F.max("day")).first()[0]
    closed = _fresh(spark, path, last).where((F.col("batch_id") <= F.lit(through_batch)) & (F.col("day") < F.lit(latest)))
    sizes = {row["day"]: row["count"] for row in closed.groupBy("day").count().collect()}
    if not sizes:
        return []

    rows, old = closed.drop("batch_id"), _compacted(spark, path, last, set(sizes))
    rows = rows.unionByName(old.drop("run")) if old else rows
    files = rows.groupBy("day").agg((F.floor(F.count(F.lit(1)) / FILE_ROWS) + 1).alias("files"))
    dealt = rows.withColumn("row", F.monotonically_increasing_id()).join(F.broadcast(files), "day")
    dealt = dealt.withColumn("file", F.col("row") % F.col("files")).repartition("day", "file").drop("row", "files", "file")
    sequence = last.sequence + 1 if last else 1
    dealt.write.mode("overwrite").partitionBy("day").parquet(f"{path}_compacted/run={sequence}")

    paths = {d.day: d.path for d in last.days} if last else {}
    paths |= {day: f"run={sequence}/day={day.isoformat()}" for day in sizes}
    record = spark.createDataFrame([(sequence, through_batch, latest, sorted(paths.items()))], RECORD)
    record.coalesce(1).write.mode("append").json(f"{path}_compactions")
    return sorted(sizes)
