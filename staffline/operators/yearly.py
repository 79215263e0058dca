"""Leave quotas and holiday calendars: yearly uploads, typed and checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.columns import is_weekday, lenient_integer, parse_iso_date
from staffline.operators.quality import reasons, too_long

REASON_MAX_CHARS = 50


def clean_quotas(feed: DataFrame) -> DataFrame:
    """Every quota line typed: emp_id bigint, leave_quota int, year int (junk to NULL)."""
    return feed.select(
        "file_name",
        "file_time",
        lenient_integer("emp_id", "bigint").alias("emp_id"),
        lenient_integer("leave_quota", "int").alias("leave_quota"),
        lenient_integer("year", "int").alias("year"),
    )


def clean_holidays(feed: DataFrame) -> DataFrame:
    """Every calendar line typed: ISO date parsed, weekday flag, reason unchanged."""
    date = parse_iso_date("date")
    return feed.select(
        "file_name",
        "file_time",
        "reason",
        date.alias("date"),
        is_weekday(date).alias("weekday"),
    )


def quota_reasons(typed: DataFrame) -> DataFrame:
    return typed.withColumn(
        "reasons",
        reasons(
            ("emp_id_null", F.col("emp_id").isNull()),
            ("leave_quota_null", F.col("leave_quota").isNull()),
            ("year_null", F.col("year").isNull()),
        ),
    )


def holiday_reasons(typed: DataFrame) -> DataFrame:
    return typed.withColumn(
        "reasons",
        reasons(
            ("reason_null", F.col("reason").isNull()),
            ("reason_too_long", too_long(F.col("reason"), REASON_MAX_CHARS)),
            ("date_null", F.col("date").isNull()),
        ),
    )


def valid_quotas(feed: DataFrame) -> DataFrame:
    """Quota rows that satisfy the NOT NULL rules, repeats kept, with their file."""
    return clean_quotas(feed).where(
        F.col("emp_id").isNotNull() & F.col("leave_quota").isNotNull() & F.col("year").isNotNull()
    )


def quotas_to_write(feed: DataFrame) -> DataFrame:
    return quota_reasons(clean_quotas(feed)).where(F.size("reasons") == 0).select(
        "emp_id", "leave_quota", "year"
    )


def holidays_to_write(feed: DataFrame) -> DataFrame:
    return holiday_reasons(clean_holidays(feed)).where(F.size("reasons") == 0).select("reason", "date")


def _joined_line(*cols: str) -> F.Column:
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def yearly_violations(quota_feed: DataFrame, holiday_feed: DataFrame) -> DataFrame:
    """Quota and holiday lines that break the target tables' rules, as raw text lines."""
    quota = (
        quota_reasons(
            quota_feed.select(
                "file_name",
                _joined_line("emp_id", "leave_quota", "year").alias("line"),
                lenient_integer("emp_id", "bigint").alias("emp_id"),
                lenient_integer("leave_quota", "int").alias("leave_quota"),
                lenient_integer("year", "int").alias("year"),
            )
        )
        .where(F.size("reasons") > 0)
        .select(F.lit("quota").alias("source"), "file_name", "line", "reasons")
    )
    holiday = (
        holiday_reasons(
            holiday_feed.select(
                "file_name",
                _joined_line("reason", "date").alias("line"),
                "reason",
                parse_iso_date("date").alias("date"),
            )
        )
        .where(F.size("reasons") > 0)
        .select(F.lit("holiday").alias("source"), "file_name", "line", "reasons")
    )
    return quota.unionByName(holiday)
