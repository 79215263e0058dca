"""Table rules (NOT NULL, length, key) checked before a write.

A stored table rejects a whole insert when one row breaks a rule. The loads
instead split each batch into rows to write and rows to quarantine, each
rejected row carrying the list of rules it breaks, in a fixed order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reasons(*checks: tuple[str, Column]) -> Column:
    """Array of the names whose condition is true, in the order given."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def too_long(c: Column, limit: int) -> Column:
    return F.length(c) > limit


def unknown_ids(uses: dict[str, DataFrame], known: DataFrame, key: str) -> DataFrame:
    """Ids that occur in ``uses`` but not in ``known``, with the rows each use has of them.

    The rows are counted before any shuffle, so an id in very many rows costs no more.
    """
    counted = reduce(
        DataFrame.unionByName,
        [rows.select(key, *[F.lit(int(use == name)).alias(name) for name in uses]) for use, rows in uses.items()],
    )
    totals = counted.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.sum(name).alias(name) for name in uses])
    return totals.join(known.select(key), key, "left_anti")


def repeated_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """Keys of two or more rows (NULLs equal), with the number of rows and of distinct rows.

    Equal rows are counted first, so that a much repeated row never meets a single task.
    """
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct.groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )
