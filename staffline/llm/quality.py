"""Keep or reject documents by statistics of their text: fixed rules, then boosted trees fitted to labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.boosting import Trees, fit
from staffline.llm.spread import stored
from staffline.llm.texts import IS_SPACE, flat, mix, ragged_sum, shingle_hashes, slice_hashes, text_chunks, word_bounds

#: Most labelled documents that the trees are fitted to; the model needs no more, however large the corpus.
LABELLED = 20_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares the trees look at: +1 may only raise the verdict, -1 only lower it.
SHARES = {
    "symbol_share": -1, "repeat_share": -1, "dup_line_share": -1, "repeated_word_share": 0, "upper_share": 0,
    "digit_share": 0, "mark_share": 0, "stop_share": 0, "word_length": 0, "line_words": 0, "log_words": 0, "bar_share": 0,
}
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_DIGIT = np.isin(np.arange(256), range(48, 58))
_MARK = np.isin(np.arange(256), list(b"!?"))
_STOP = np.isin(np.arange(256), list(b".,"))


def _repeated_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    seen: set[bytes] = set()
    again = 0
    for line in lines:
        again += line in seen and bool(line.strip())
        seen.add(line)
    return again


def statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """``COUNTS`` and ``SHARES`` of each text."""
    data, offsets = flat(texts)
    starts, ends, bounds = word_bounds(data, offsets)
    count = lambda table: ragged_sum(table[data].astype(np.int64), offsets)
    n_words = np.diff(bounds)
    words = slice_hashes(data, starts, ends)
    windows, cuts = shingle_hashes(words, bounds, 3)
    owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
    windows = windows ^ mix(owner.astype(np.uint64))
    ordered = np.argsort(windows)
    same = windows[ordered][1:] == windows[ordered][:-1]
    twice = np.zeros(len(windows), bool)
    twice[ordered[1:][same]] = twice[ordered[:-1][same]] = True
    first = (np.arange(len(windows)) + np.repeat(bounds[:-1] - cuts[:-1], np.diff(cuts)))[twice]
    covered = np.zeros(len(words) + 2, np.int64)
    for k in range(3):
        covered[first + k] = 1
    owner = np.repeat(np.arange(len(texts)), n_words)
    _, once = np.unique(words ^ mix(owner.astype(np.uint64)), return_index=True)
    distinct = np.bincount(owner[once], minlength=len(texts))
    chars = count(~IS_SPACE & ((np.arange(256) & 0xC0) != 0x80))
    repeated, lines = np.array([_repeated_lines(t) for t in texts], np.int64), np.array([t.count(b"\n") + 1 for t in texts])
    counts = dict(zip(COUNTS, (n_words, chars, count(_SYMBOL), repeated, ragged_sum(covered[:-2], bounds))))
    w, c = np.maximum(n_words, 1), np.maximum(chars, 1)
    shares = (
        counts["n_symbols"] / c, counts["n_repeat_words"] / w, repeated / lines, 1 - distinct / w, count(_UPPER) / c,
        count(_DIGIT) / c, count(_MARK) / w, count(_STOP) / w, chars / w, n_words / lines, np.log1p(n_words), count(np.arange(256) == 124) / w,
    )
    return counts | {k: v.astype(float) for k, v in zip(SHARES, shares)}


def with_statistics(docs: DataFrame) -> DataFrame:
    """The statistics of every row's text beside the other columns; a null text counts as empty."""
    others = [f for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            yield pa.record_batch({f.name: batch.column(f.name) for f in others} | statistics(batch.column("text").to_pylist()))

    columns = [*(f"{f.name} {f.dataType.simpleString()}" for f in others), *(f"{c} long" for c in COUNTS), *(f"{s} double" for s in SHARES)]
    return docs.mapInArrow(run, ", ".join(columns))


def fit_quality(measured: DataFrame, labels: DataFrame, most: int = LABELLED) -> Trees:
    """Fit trees to ``labels`` (``doc_id``, ``quality`` 0 or 1), to ``most`` of them at the most, chosen by a hash of the id."""
    known = measured.join(labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct(), "doc_id")
    place = F.xxhash64("doc_id")
    share = F.lit(min(1.0, most / max(1, known.count())))
    rows = known.where(F.pmod(place, F.lit(1 << 40)) <= share * (1 << 40)).orderBy(place, "quality").limit(most).select(*SHARES, "quality").toPandas()
    if rows.empty:
        return Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 1.0)
    return fit(rows[list(SHARES)].to_numpy(), rows["quality"].to_numpy(float), np.array(list(SHARES.values())))


def judge(docs: DataFrame, labels: DataFrame, keep_above: float = 0.5, ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return ``ids``, the counts, ``base_failed``, ``quality`` and ``kept`` for every row of ``docs``.

    A document fails the fixed rules with fewer than 50 words, or with more than half
    its words in repeated three-word windows. Any other is kept when the trees, fitted
    to ``labels``, give it a quality above ``keep_above``. A null or empty text fails;
    without labels only the rules decide. Repeated rows are judged each.
    """
    measured = stored(with_statistics(docs.select(*ids, "text")), "statistics")
    trees = fit_quality(measured, labels)

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.column_stack(columns)))

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumn("quality", score(*SHARES)).withColumn("base_failed", failed)
    return judged.select(*ids, *COUNTS, "base_failed", (~failed & (F.col("quality") > keep_above)).alias("kept"), "quality")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, each row by its own verdict."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_number"), F.struct("*").alias("whole")), "rows")
    named = rows.select("row_number", "whole.doc_id", "whole.text")
    rejected = judge(named, labels, ids=("doc_id", "row_number")).where("NOT kept").select("row_number")
    return rows.join(rejected, "row_number", "left_anti").select("whole.*")
