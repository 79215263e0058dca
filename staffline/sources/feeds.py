"""Landing-file tables: scans, arrival windows and file manifests.

Landing data arrives as one row per CSV line with the file's name and
modification time (``file_name``, ``file_time``). A daily load picks the files
modified between 00:00:00 and 07:00:00 UTC of its run day, both ends included;
a yearly load picks the newest file only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Daily landing files are loaded when modified in [d 00:00:00, d 07:00:00] UTC.
WINDOW_OPENS = dt.timedelta(hours=0)
WINDOW_CLOSES = dt.timedelta(hours=7)

#: Fields that a CSV line may have unless told otherwise.
CSV_WIDTH = 50

DAILY_FEEDS = ("staff_feed", "period_feed", "leave_feed")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession, paths: list[str] | str, columns: list[str] | None = None, line_sep: str | None = None, width: int = CSV_WIDTH
) -> DataFrame:
    """Scan header CSV files as text columns, bound by header name, with file metadata.

    Files may order their columns differently, and a column that some files lack is NULL there:
    each line meets the header of its own file, so any number of files and headers takes one scan.
    Without ``columns``, another scan finds all their names. Quoted fields may
    hold line breaks; quotes in them are doubled. An empty field is NULL, quoted or not.
    Without ``line_sep``, each file's first line break tells how its lines end.
    A line with more than ``width`` fields fails. No files give no rows.
    """
    options = {"header": False, "multiLine": True, "escape": '"', "recursiveFileLookup": True, "enforceSchema": True}
    if line_sep:
        options["lineSep"] = line_sep
    fields = [f"f{i}" for i in range(width + 1)]
    parsed = spark.read.options(**options).schema(", ".join(f"{f} string" for f in fields)).csv(paths)
    too_wide = F.when(F.col(fields[-1]).isNotNull(), F.raise_error(F.lit(f"a CSV line has more than {width} fields")))
    # one task reads a file in order, so its first line has the lowest number
    lines = parsed.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.coalesce(too_wide.cast("array<string>"), F.array(*fields[:-1])).alias("values"),
        F.monotonically_increasing_id().alias("line"),
    )
    in_file = Window.partitionBy("file_name").orderBy("line")
    bound = lines.withColumns({"header": F.first("values").over(in_file), "at": F.row_number().over(in_file)}).where("at > 1")
    if columns is None:
        names = bound.select(F.explode("header").alias("name")).where("name is not null").distinct().orderBy("name")
        columns = [row["name"] for row in names.collect()]

    def field(name: str) -> Column:
        at = F.array_position("header", F.lit(name)).cast("int")
        return F.nullif(F.get("values", at - 1), F.lit("")).alias(name)

    return bound.select("file_name", "file_time", *[field(name) for name in columns])


def window_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return start + WINDOW_OPENS, start + WINDOW_CLOSES


def in_window(file_time: Column, day: dt.date) -> Column:
    """True when the file was modified inside the arrival window of ``day``."""
    lo, hi = window_bounds(day)
    return file_time.between(F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp"))


def arrivals(feed: DataFrame, day: dt.date) -> DataFrame:
    """Rows of the files that arrived in ``day``'s window (a range filter pushed to the scan)."""
    return feed.where(in_window(F.col("file_time"), day))


def arrival_day(file_time: Column) -> Column:
    """The run day whose window holds ``file_time``, or NULL when it misses every window."""
    day = F.to_date(file_time)
    opens = day.cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(WINDOW_OPENS.seconds // 3600))
    closes = day.cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(WINDOW_CLOSES.seconds // 3600))
    return F.when(file_time.between(opens, closes), day)


def with_run_day(feed: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows of all daily runs from ``first_day`` to ``last_day``, tagged with ``run_day``.

    A file belongs to at most one run, the day of its own date, so all runs can
    be evaluated in one pass instead of one job per day. The outer time range is
    pushed down to the scan.
    """
    lo, _ = window_bounds(first_day)
    _, hi = window_bounds(last_day)
    return (
        feed.where(F.col("file_time").between(F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")))
        .withColumn("run_day", arrival_day(F.col("file_time")))
        .where(F.col("run_day").isNotNull())
    )


def with_file_day(feed: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows of all files dated from ``first_day`` to ``last_day``, in time for a run or not; ``run_day`` is the file's day."""
    start = dt.datetime.combine(first_day, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    dated = feed.where((F.col("file_time") >= F.lit(start)) & (F.col("file_time") < F.lit(end)))
    return dated.withColumn("run_day", F.to_date("file_time"))


def is_late() -> Column:
    """True for rows of files that missed the window of their day."""
    return arrival_day(F.col("file_time")).isNull()


def files_of(feed: DataFrame) -> DataFrame:
    """One row per landing file: name, modification time and number of rows."""
    return feed.groupBy("file_name", "file_time").agg(F.count(F.lit(1)).alias("row_count"))


def latest_file_name(feed: DataFrame) -> DataFrame:
    """A one-row table naming the newest file: latest file_time, then smallest file_name.

    A single global aggregate with partial aggregation; no sort of the feed.
    """
    best = F.min(F.struct((-F.unix_micros("file_time")).alias("age"), F.col("file_name").alias("name")))
    return feed.agg(best.alias("best")).select(F.col("best.name").alias("file_name")).where(
        F.col("file_name").isNotNull()
    )


def newest_file_rows(feed: DataFrame) -> DataFrame:
    """Rows of the newest file only; an empty feed gives no rows.

    The one-row file name is broadcast, so the feed is filtered without a shuffle.
    """
    return feed.join(F.broadcast(latest_file_name(feed)), "file_name", "left_semi")


def arrival_manifest(
    feeds: dict[str, DataFrame], first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Per feed and run day, the files that arrived in the window; an empty day skips the load."""
    parts = [
        files_of(with_run_day(df.select("file_name", "file_time"), first_day, last_day).drop("run_day"))
        .withColumn("run_day", F.to_date("file_time"))
        .select(F.lit(name).alias("feed"), "file_name", "file_time", "run_day", "row_count")
        for name, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def late_files(feeds: dict[str, DataFrame]) -> DataFrame:
    """Files modified outside the arrival window of their own day: never loaded."""
    parts = [
        files_of(df.select("file_name", "file_time"))
        .where(arrival_day(F.col("file_time")).isNull())
        .select(
            F.lit(name).alias("feed"),
            "file_name",
            "file_time",
            F.to_date("file_time").alias("file_date"),
            "row_count",
        )
        for name, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def day_span(first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    n = (last_day - first_day).days
    return [first_day + dt.timedelta(days=i) for i in range(n + 1)]


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a landing folder with their modification time and size, without reading contents.

    Selecting only metadata columns of the ``binaryFile`` source keeps the
    file bodies unread; the result feeds the arrival window or the newest-file choice.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.col("path").alias("file_name"), F.col("modificationTime").alias("file_time"), "length")
    )


def newest_landing_file(spark: SparkSession, folder: str) -> DataFrame:
    """One-row table naming the newest file of a folder; an empty folder gives no row."""
    return latest_file_name(list_landing_files(spark, folder))
