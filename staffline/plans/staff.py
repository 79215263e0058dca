"""Employee, yearly-upload and landing-file jobs, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import staff as sf
from staffline.operators import yearly as yr
from staffline.plans.inputs import FIRST_DAY, LAST_DAY, daily_runs, table
from staffline.session import new_work_dir
from staffline.sources import feeds, sinks


EMPLOYEES = "name string, age int, emp_id bigint, processed_date date"


def _typed_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.typed_employees(daily_runs(spark, data_dir, "staff_feed"))


def store_employees(landed: DataFrame, root: str, first_day=FIRST_DAY, last_day=LAST_DAY) -> DataFrame:
    """Load landing rows of a span into the employee table under ``root``; rejected rows are quarantined.

    Both tables are partitioned by load day and written with dynamic partition
    overwrite, so all days go in one job and a rerun of a day replaces only it.
    """
    typed = sf.typed_employees(feeds.with_run_day(landed, first_day, last_day))
    sinks.replace_partitions(sf.employees_to_write(typed), f"{root}/employees", ["processed_date"])
    sinks.replace_partitions(sf.employee_quarantine(typed), f"{root}/employee_quarantine", ["processed_date"])
    return landed.sparkSession.read.schema(EMPLOYEES).parquet(f"{root}/employees")


def load_employees(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Employee table after the daily runs of the span, with rejected rows quarantined."""
    return store_employees(table(spark, data_dir, "staff_feed"), table_path or new_work_dir(spark, "employees"))


def employee_violations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Landing rows of the daily employee loads that break the table's rules, with reasons, as the quarantine table holds them."""
    rejected = sf.employee_quarantine(_typed_staff(spark, data_dir))
    path = f"{root or new_work_dir(spark, 'employees')}/employee_quarantine"
    sinks.replace_partitions(rejected, path, ["processed_date"])
    return spark.read.schema(rejected.schema).parquet(path).select(rejected.columns)


def _store_upload(checked: DataFrame, newest: DataFrame, root: str, name: str, columns: list[str]) -> DataFrame:
    """Add an upload's rows to a yearly table, bad ones to its quarantine; loading the file again replaces them.

    Each upload has a partition of its own, named by a hash of its file name. Without an upload nothing is loaded.
    """
    good = checked.where("size(reasons) = 0").select(columns)
    upload = newest.select(F.xxhash64("file_name").alias("upload")).first()
    # a table that no upload has filled yet is there all the same
    good.limit(0).withColumn("upload", F.lit(0)).write.mode("ignore").partitionBy("upload").parquet(f"{root}/{name}")
    if upload:
        part = f"upload={upload['upload']}"
        checked.where("size(reasons) > 0").write.mode("overwrite").parquet(f"{root}/{name}_quarantine/{part}")
        good.write.mode("overwrite").parquet(f"{root}/{name}/{part}")
    return checked.sparkSession.read.schema(checked.select(columns).schema).parquet(f"{root}/{name}").select(columns)


def load_quotas(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Rows of the newest quota upload that pass the NOT NULL rules; the rest are quarantined."""
    newest = feeds.newest_file_rows(table(spark, data_dir, "quota_feed"))
    checked = yr.quota_reasons(yr.clean_quotas(newest))
    root = table_path or new_work_dir(spark, "quotas")
    return _store_upload(checked, newest, root, "quotas", ["emp_id", "leave_quota", "year"])


def load_holidays(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Rows of the newest holiday file that pass the table rules; the rest are quarantined."""
    newest = feeds.newest_file_rows(table(spark, data_dir, "holiday_feed"))
    checked = yr.holiday_reasons(yr.clean_holidays(newest))
    root = table_path or new_work_dir(spark, "holidays")
    return _store_upload(checked, newest, root, "holidays", ["reason", "date"])


def clean_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    return yr.clean_quotas(table(spark, data_dir, "quota_feed"))


def clean_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return yr.clean_holidays(table(spark, data_dir, "holiday_feed"))


def yearly_file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return yr.yearly_violations(table(spark, data_dir, "quota_feed"), table(spark, data_dir, "holiday_feed"))


def _daily_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: table(spark, data_dir, name) for name in feeds.DAILY_FEEDS}


def arrival_manifest(spark: SparkSession, data_dir: str, first_day=FIRST_DAY, last_day=LAST_DAY) -> DataFrame:
    """Files that arrived in each run day's window, per daily feed."""
    return feeds.arrival_manifest(_daily_feeds(spark, data_dir), first_day, last_day)


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that miss every arrival window and are never loaded."""
    return feeds.late_files(_daily_feeds(spark, data_dir))
