"""Ways to spread work over tasks so that no large group lands in one of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.texts import release_memory
from staffline.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back: computed once, safe from lost executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 100_000) -> Iterator[pa.Table]:
    """Regroup a partition sorted by ``key`` into tables of about ``rows`` rows that cut no group."""
    held, n, wanted = [], 0, rows
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n < wanted:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table[key].to_numpy()
        other = np.flatnonzero(keys != keys[-1])
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield table.slice(0, cut)
        held, n = table.slice(cut).to_batches(), table.num_rows - cut
        wanted = n + rows
    if n:
        yield pa.Table.from_batches(held).combine_chunks()


def map_groups(df: DataFrame, key: str, work: Callable[[pa.Table], pa.Table], schema: str, order: tuple[str, ...] = (), rows: int = 100_000) -> DataFrame:
    """Apply ``work`` to tables of whole groups of the long column ``key``, many small groups at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key, rows):
            yield from work(table).to_batches()
            release_memory()

    return df.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, schema)


def with_total_before(df: DataFrame, group: list[str], bucket: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows that come earlier in the row's group.

    Rows of a group are ordered by the ``bucket`` columns, then by ``order``. Each
    (group, buckets) is summed alone and gets the totals of what lies before it,
    level by level, so a group that holds most of the table is still spread over as
    many tasks as it has buckets. Group and bucket columns must not be null.
    """
    cell, zero = [*group, *bucket], F.lit(0)
    cells = df.groupBy(*cell).agg(F.sum(value).alias("_total"))
    ahead = cells.select(*cell)
    for depth in range(len(bucket)):
        outer, level = cell[: len(group) + depth], cell[: len(group) + depth + 1]
        earlier = Window.partitionBy(*outer).orderBy(level[-1]).rowsBetween(Window.unboundedPreceding, -1)
        totals = cells.groupBy(*level).agg(F.sum("_total").alias("_total"))
        ahead = ahead.join(totals.select(*level, F.coalesce(F.sum("_total").over(earlier), zero).alias(f"_before_{depth}")), level)
    inside = Window.partitionBy(*cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = [f"_before_{depth}" for depth in range(len(bucket))]
    within = df.withColumn("_within", F.coalesce(F.sum(value).over(inside), zero))
    return within.join(ahead, cell).withColumn(name, sum(map(F.col, parts), F.col("_within"))).drop("_within", *parts)
