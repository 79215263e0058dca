"""Daily loads and strike settlement, and the stored tables that they maintain.

State lives under one root folder:

* ``employees``, ``employee_quarantine``: append-only, partitioned by load day,
  written with dynamic partition overwrite, so a rerun of a day replaces exactly
  that day's rows;
* ``leave``, ``leave_archive``: partitioned by load day too. The live table has a book
  for each year. The first run of a year opens its book with the rows that are
  still live and moves the others to the archive; the closed book stays, so that
  run can be repeated like any other;
* ``ledger``, ``ladder`` and ``terminated``: mutable, one snapshot folder per day, each
  computed from the previous day's snapshot and never written over a folder
  the plan reads.

No stored partition of an earlier run is ever deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.operators import leave as lv
from staffline.operators import staff as sf
from staffline.plans.inputs import FIRST_DAY, LAST_DAY, table
from staffline.session import materialize, new_work_dir, use_utc
from staffline.sources import feeds, sinks

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("emp_id", T.LongType()),
        T.StructField("designation", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("salary", T.DecimalType(10, 0)),
        T.StructField("status", T.StringType()),
        T.StructField("processed_date", T.DateType()),
    ]
)

# DDL of the stored tables: name, columns, partition columns.
TABLES = {
    "employees": ("name STRING NOT NULL, age INT NOT NULL, emp_id BIGINT NOT NULL, processed_date DATE", ["processed_date"]),
    "employee_quarantine": (
        "file_name STRING, name STRING, age STRING, emp_id STRING, reasons ARRAY<STRING>, processed_date DATE",
        ["processed_date"],
    ),
    "periods": (
        "emp_id BIGINT, designation STRING, start_date DATE, end_date DATE, salary DECIMAL(10,0), "
        "status STRING, processed_date DATE",
        [],
    ),
    "headcount": ("designation STRING NOT NULL, active_employee_count BIGINT", []),
    "quotas": ("emp_id BIGINT NOT NULL, leave_quota INT NOT NULL, year INT NOT NULL", []),
    "holidays": ("reason STRING NOT NULL, date DATE NOT NULL", []),
    "leave": ("emp_id BIGINT, date DATE, status STRING, book INT, part STRING, run_day DATE", ["book", "part", "run_day"]),
    "leave_archive": ("emp_id BIGINT, date DATE, status STRING, part STRING, run_day DATE", ["part", "run_day"]),
    "potential_leave": ("emp_id BIGINT, upcoming_leaves INT", []),
    "messages": (
        "sender_id BIGINT, receiver_id BIGINT, msg_text STRING, is_flagged BOOLEAN, msg_timestamp TIMESTAMP, "
        "day DATE, batch_id BIGINT",
        ["day", "batch_id"],
    ),
    "ledger": (
        "employee_id BIGINT, strike_count BIGINT, last_strike_date TIMESTAMP, salary DECIMAL(23,2), "
        "new_salary DECIMAL(23,2)",
        [],
    ),
    "ladder": (
        "employee_id BIGINT, strike_count INT, last_strike_date DATE, salary DECIMAL(23,2), "
        + ", ".join(f"sc_{k} DECIMAL(23,2)" for k in range(1, 10)),
        [],
    ),
}


def create_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create every stored table (Parquet, at ``location/<table>``) when absent; list their columns."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, (columns, parts) in TABLES.items():
        partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet"
            f"{partitioned} LOCATION '{location}/{name}'"
        )
    rows = [
        (name, c.name, c.dataType, c.nullable, c.isPartition)
        for name in TABLES
        for c in spark.catalog.listColumns(f"{database}.{name}")
    ]
    return spark.createDataFrame(rows, "table string, column string, type string, nullable boolean, partition boolean")


def create_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the workforce tables in a fresh database under the checkpoint root."""
    use_utc(spark)
    location = new_work_dir(spark, "warehouse")
    database = "staffline_" + location.rsplit("-", 1)[-1][:12]
    return create_tables(spark, database, location)


# -------------------------------------------------------------- daily loads


def load_employees_day(spark: SparkSession, data_dir: str, root: str, day: dt.date) -> None:
    """Load the employee files of ``day``'s window; replaces that day's rows on a rerun."""
    runs = feeds.arrivals(table(spark, data_dir, "staff_feed"), day).withColumn("run_day", F.lit(day))
    typed = sf.typed_employees(runs)
    sinks.replace_day(sf.employees_to_write(typed), f"{root}/employees", "processed_date", day)
    sinks.replace_day(sf.employee_quarantine(typed), f"{root}/employee_quarantine", "processed_date", day)


def load_employees_span(spark: SparkSession, data_dir: str, root: str, first_day=FIRST_DAY, last_day=LAST_DAY) -> None:
    """All daily employee loads of a span in one job, into the same day partitions."""
    typed = sf.typed_employees(feeds.with_run_day(table(spark, data_dir, "staff_feed"), first_day, last_day))
    sinks.replace_partitions(sf.employees_to_write(typed), f"{root}/employees", ["processed_date"])
    sinks.replace_partitions(sf.employee_quarantine(typed), f"{root}/employee_quarantine", ["processed_date"])


def _leave_book(root: str, year: int, part: str) -> str:
    return f"{root}/leave/book={year}/part={part}"


def open_leave_book(spark: SparkSession, root: str, day: dt.date, last_year: int) -> None:
    """Change of year at the run of ``day``: live rows of past years go to the archive, the rest to a new book."""
    live = spark.read.schema(LEAVE_SCHEMA).parquet(f"{root}/leave/book={last_year}")
    expired = lv.is_past_year(F.col("date"), F.lit(day))
    carried = live.where(~expired).hint("rebalance", "run_day")
    carried.write.mode("overwrite").partitionBy("run_day").parquet(_leave_book(root, day.year, "carried"))
    sinks.replace_day(live.where(expired), f"{root}/leave_archive/part=moved", "run_day", day)


def load_leave_day(spark: SparkSession, data_dir: str, root: str, day: dt.date, feed: str = "leave_feed") -> None:
    """Load the leave files of ``day``'s window; the first run of a year also moves what has expired."""
    landed = table(spark, data_dir, feed)
    typed = lv.clean_leave(feeds.arrivals(landed, day).withColumn("run_day", F.lit(day)))
    sinks.replace_day(lv.daily_live_rows(typed, lv.ACTIVE), _leave_book(root, day.year, "loaded"), "run_day", day)
    sinks.replace_day(lv.daily_archive_rows(typed), f"{root}/leave_archive/part=late", "run_day", day)
    # however long ago: a year may have passed without any leave file
    last_run = landed.where(F.col("file_time") < F.lit(feeds.window_bounds(day)[0])).agg(F.max(feeds.arrival_day(F.col("file_time")))).first()[0]
    if last_run and last_run.year < day.year:
        open_leave_book(spark, root, day, last_run.year)


def load_leave_span(
    spark: SparkSession, data_dir: str, root: str, first_day=FIRST_DAY, last_day=LAST_DAY, feed: str = "leave_feed"
) -> None:
    """All daily leave loads of a span: one job for the runs of a year, one for each change of year."""
    last_year = None
    for year in range(first_day.year, last_day.year + 1):
        opens, closes = max(first_day, dt.date(year, 1, 1)), min(last_day, dt.date(year, 12, 31))
        runs = feeds.with_run_day(table(spark, data_dir, feed), opens, closes)
        first_run = runs.agg(F.min("run_day")).first()[0]
        if last_year and not first_run:
            continue
        typed = lv.clean_leave(runs)
        sinks.replace_partitions(lv.daily_live_rows(typed, lv.ACTIVE), _leave_book(root, year, "loaded"), ["run_day"])
        sinks.replace_partitions(lv.daily_archive_rows(typed), f"{root}/leave_archive/part=late", ["run_day"])
        if last_year:
            open_leave_book(spark, root, first_run, last_year)
        last_year = year


LEAVE_SCHEMA = "emp_id bigint, date date, status string, run_day date"
EMPLOYEE_SCHEMA = "name string, age int, emp_id bigint, processed_date date"


def stored_employees(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(EMPLOYEE_SCHEMA).parquet(f"{root}/employees")


def leave_archive(spark: SparkSession, root: str) -> DataFrame:
    """The stored archive: rows that came ``late``, and rows ``moved`` from the live table by the run of ``run_day``."""
    return spark.read.schema(f"{LEAVE_SCHEMA}, part string").parquet(f"{root}/leave_archive")


def stored_leave(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Live and archive tables after the run of ``as_of``, tagged ``stored_in``."""
    # explicit schemas: a table whose runs wrote no row yet still reads as empty
    books = spark.read.schema(f"{LEAVE_SCHEMA}, book int").parquet(f"{root}/leave").where(F.col("run_day") <= F.lit(as_of))
    open_book = books.where(F.col("book") <= as_of.year).agg(F.max("book")).scalar()
    archived = leave_archive(spark, root).where(F.col("run_day") <= F.lit(as_of))
    return books.where(F.col("book") == open_book).select(
        "emp_id", "date", "status", F.lit("leave").alias("stored_in")
    ).unionByName(archived.select("emp_id", "date", "status", F.lit("archive").alias("stored_in")))


def rerun_days(spark: SparkSession, data_dir: str, root: str, days: list[dt.date]) -> None:
    """Run the employee and leave loads again for ``days``; each rerun replaces its own day."""
    for day in days:
        load_employees_day(spark, data_dir, root, day)
        load_leave_day(spark, data_dir, root, day)


def rerun_after_failure_base(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Backfill the employee and leave loads of the span into a fresh root; returns (root, employees)."""
    root = new_work_dir(spark, "reruns")
    load_employees_span(spark, data_dir, root)
    load_leave_span(spark, data_dir, root)
    return root, stored_employees(spark, root)


# ------------------------------------------------------ strike settlement

LEDGER_SCHEMA = "employee_id bigint, strike_count bigint, last_strike_date timestamp, salary decimal(23,2), new_salary decimal(23,2)"
LADDER_SCHEMA = "employee_id bigint, strike_count int, last_strike_date date, salary decimal(23,2), " + ", ".join(
    f"sc_{k} decimal(23,2)" for k in range(1, 10)
)
TERMINATED_SCHEMA = "employee_id bigint, terminated_on date"


def start_strike_state(spark: SparkSession, root: str, day_before: dt.date) -> None:
    """Write an empty ledger, ladder and termination list as the state after ``day_before``."""
    for name, schema in (("ledger", LEDGER_SCHEMA), ("ladder", LADDER_SCHEMA), ("terminated", TERMINATED_SCHEMA)):
        sinks.write_snapshot(spark.createDataFrame([], schema), root, name, day_before)


def settle_strikes_day(
    spark: SparkSession, data_dir: str, root: str, day: dt.date, roles: DataFrame, rebase: bool = False
) -> None:
    """Settle one day over the stored state of the day before and store the new state.

    Reads only that day's records (the time range reaches the scan) and writes the
    ledger, ladder and termination list as the day's snapshots. A rerun reads the
    same previous state and replaces the same snapshots.
    """
    from staffline.operators import messages as msg
    from staffline.operators import strikes as st
    from staffline.plans.inputs import flag_words

    use_utc(spark)
    prev = day - dt.timedelta(days=1)
    ledger = sinks.read_snapshot(spark, root, "ledger", prev)
    ladder = sinks.read_snapshot(spark, root, "ladder", prev)
    terminated = sinks.read_snapshot(spark, root, "terminated", prev)
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    records = table(spark, data_dir, "message_records").where(
        (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1)))
    )
    counts = materialize(msg.daily_strike_counts(msg.moderate(msg.parse_records(records), flag_words(spark, data_dir))))
    next_ledger, next_ladder, newly = st.settle_day(
        ledger, ladder, terminated.select("employee_id"), counts, roles, day, rebase=rebase
    )
    sinks.write_snapshot(next_ledger, root, "ledger", day)
    sinks.write_snapshot(next_ladder, root, "ladder", day)
    ended = newly.select("employee_id", F.lit(day).alias("terminated_on"))
    sinks.write_snapshot(terminated.unionByName(ended), root, "terminated", day)


def strike_days(
    spark: SparkSession, data_dir: str, root: str, first_day: dt.date, last_day: dt.date, roles: DataFrame
) -> DataFrame:
    """Settle every day from ``first_day`` to ``last_day`` in order; returns the last ledger.

    Each day's state is written before the next day reads it, so the plan never
    grows with the number of days and a failed day can be rerun on its own.
    """
    start_strike_state(spark, root, first_day - dt.timedelta(days=1))
    for day in feeds.day_span(first_day, last_day):
        settle_strikes_day(spark, data_dir, root, day, roles)
    return sinks.read_snapshot(spark, root, "ledger", last_day)
