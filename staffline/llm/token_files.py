"""Find the documents of flat token files: ids end to end, no index, an end-of-document id between texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.spread import stored

BLOCK_BYTES = 8_000_000


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file:///") else path)


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``(file, document, start, n_tokens, ended)`` for every document of the files in ``folder``.

    ``document`` counts from 0 in each file, ``start`` is the place of its first id, and
    ``n_tokens`` leaves out the separator. Files hold little-endian unsigned ids of
    ``width`` bytes. Blocks of any file are searched in parallel; running totals over
    their counts and last separators then tell each block which document it starts in
    and where that one began, so a document may span many blocks. Separators side by
    side enclose an empty document. Ids after a file's last separator are a document
    with ``ended`` false; an empty file has none, and part of an id at its end is left out.
    """
    block = block_bytes // width * width
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length").where(F.col("length") >= width)
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - width, F.lit(block).cast("long"))).alias("at"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, at in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(block, (length - at) // width * width), at), f"<u{width}")
                cuts = np.flatnonzero(ids == separator) + at // width
                end = at // width + len(ids)
                open_end = end == length // width and ids[-1] != separator
                cuts = np.append(cuts, end) if open_end else cuts
                yield pa.record_batch({"path": [path], "at": [at], "cuts": pa.array([cuts.astype(np.int64)], pa.list_(pa.int64())), "open": [open_end]})

    found = stored(blocks.repartition("path", "at").mapInArrow(run, "path string, at long, cuts array<long>, open boolean"), "separators")
    earlier = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    ends = found.select("path", "at", F.size("cuts").alias("n"), F.array_max("cuts").alias("last"))
    carried = ends.select("path", "at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_documents"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("_cut"))
    each = found.join(carried, ["path", "at"]).select("*", F.posexplode("cuts").alias("_k", "_end"))
    start = F.when(F.col("_k") == 0, F.col("_cut")).otherwise(F.expr("cuts[_k - 1]")) + 1
    return each.select(
        F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("_documents") + F.col("_k")).alias("document"), start.alias("start"),
        (F.col("_end") - start).alias("n_tokens"), (~(F.col("open") & (F.col("_k") == F.size("cuts") - 1))).alias("ended"),
    )
