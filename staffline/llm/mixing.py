"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.spread import with_total_before

WORD = r"[^\x20\x09-\x0D]+"
#: Expected copies are summed exactly, so a rerun in another order gives the same mix.
COPIES = "decimal(38,15)"


def n_words(text: str = "text"):
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Return ``(source, source_size, target)``: how much the mix takes of each source.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``share`` times the total size by weight. No target exceeds ``most`` times its
    source's size: what is over goes to the others by weight. That makes each target
    the smaller of its limit and weight * level, where the level that uses up the
    total follows from running sums over the sources ordered by limit / weight. The
    windows run over one row for each source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    limited = ranked.select("source", "source_size", weight.alias("_weight"), (F.col("source_size") * most).alias("_limit"))
    limited = limited.withColumn("_full_at", F.col("_limit") / F.col("_weight"))
    everything, so_far = Window.partitionBy(), Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    used = F.sum("_limit").over(so_far) + F.col("_full_at") * (F.sum("_weight").over(everything) - F.sum("_weight").over(so_far))
    total = F.sum("source_size").over(everything) * share
    full = limited.withColumn("_total", total).withColumn("_full", used <= F.col("_total"))
    left = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everything), F.lit(0.0))
    level = left / F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything)
    return full.select("source", "source_size", F.when(F.col("_full"), F.col("_limit")).otherwise(level * F.col("_weight")).alias("target"))


def mix(docs: DataFrame, offset: float = 0.37, **shares) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each row of ``docs``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` besides any other columns. Every
    document of a source expects the same number of copies, target / source size.
    The running sum of expected copies, shifted by one random ``offset``, emits the
    document once for each whole number it crosses. Half of a source's documents run
    from short to long and the others back, so each stretch of the sum meets all
    lengths and the words taken stay near the target.

    A null source is a source; a null or wordless text has size 0 and doesn't change
    what is taken; repeated rows are taken each on its own. An empty table gives none.
    """
    targets = source_targets(docs.select("source", "size"), **shares)
    targets = targets.withColumn("_source", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("_rate", rate.cast(COPIES)).withColumnRenamed("source", "_name")
    rows = docs.join(targets, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    dealt = F.xxhash64("doc_id")
    octave = F.floor(F.log2(F.col("size") + 1) * 8)
    rows = rows.withColumn("_class", F.when(dealt % 2 == 0, octave).otherwise(10_000 - octave))
    rows = rows.withColumn("_salt", F.pmod(F.shiftright(dealt, 8), F.lit(256)))
    summed = with_total_before(rows, ["_source"], ["_class", "_salt"], ["size", "doc_id"], "_rate", "_before")
    start = F.col("_before") + F.lit(offset).cast(COPIES)
    copies = (F.floor(start + F.col("_rate")) - F.floor(start)).cast("long")
    return summed.withColumn("copies", copies).drop("_source", "_rate", "_class", "_salt", "_before")


def mix_of_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: each row, with all its columns, as many times as it has copies."""
    mixed = mix(docs.select("doc_id", "source", n_words().alias("size"), F.struct("*").alias("whole")))
    return mixed.select("whole", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("whole.*")
