"""Employee master: typed daily loads into an append-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.columns import lenient_integer
from staffline.operators.quality import reasons, too_long

NAME_MAX_CHARS = 100


def typed_employees(runs: DataFrame) -> DataFrame:
    """Landing rows (tagged with ``run_day``) typed and checked against the table rules.

    Keeps the raw text beside the typed values so rejected rows can be
    quarantined as they arrived.
    """
    age = lenient_integer("age", "int")
    emp_id = lenient_integer("emp_id", "bigint")
    return runs.select(
        "file_name",
        F.col("name"),
        age.alias("age_value"),
        emp_id.alias("emp_id_value"),
        F.col("age").alias("age_text"),
        F.col("emp_id").alias("emp_id_text"),
        F.col("run_day").alias("processed_date"),
        reasons(
            ("name_null", F.col("name").isNull()),
            ("name_too_long", too_long(F.col("name"), NAME_MAX_CHARS)),
            ("age_null", age.isNull()),
            ("emp_id_null", emp_id.isNull()),
        ).alias("reasons"),
    )


def employees_to_write(typed: DataFrame) -> DataFrame:
    """Rows that satisfy every rule, in the employee table's shape."""
    return typed.where(F.size("reasons") == 0).select(
        "name",
        F.col("age_value").alias("age"),
        F.col("emp_id_value").alias("emp_id"),
        "processed_date",
    )


def employee_quarantine(typed: DataFrame) -> DataFrame:
    """Rejected rows with their raw values and the rules they break."""
    return typed.where(F.size("reasons") > 0).select(
        "file_name",
        "name",
        F.col("age_text").alias("age"),
        F.col("emp_id_text").alias("emp_id"),
        "processed_date",
        "reasons",
    )


def latest_records(employees: DataFrame) -> DataFrame:
    """One row per non-NULL emp_id: the latest load, then the smallest name and age."""
    order = Window.partitionBy("emp_id").orderBy(
        F.desc("processed_date"), F.asc_nulls_last("name"), F.asc_nulls_last("age")
    )
    return (
        employees.where(F.col("emp_id").isNotNull())
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
