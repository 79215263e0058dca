"""Corpus jobs over the ``documents`` table of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import mixing, packing, passages, ppm, quality, repeats, sharding, simhash, url_filters, whitening
from staffline.session import materialize

HELD_OUT_FOLDS = 5

# Parts of the web by the languages wanted from them.
SITE_RULES = [
    url_filters.site("allow", "org"),
    url_filters.site("block", "example.org", "/es/"),
    url_filters.site("block", "example.org", "/en/1"),
    url_filters.site("allow", "com", "/fr/"),
    url_filters.site("block", "com", "/de/"),
]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, up to small edits."""
    return passages.repeated_passages(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes, repeats counted."""
    sized = materialize(documents(spark, data_dir).select("doc_id", "source", mixing.n_words().alias("size")))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document, and its group of near duplicates."""
    return simhash.near_duplicates(documents(spark, data_dir))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to a byte model and to word frequencies, both learnt from four fifths of all."""
    fold = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS
    return ppm.score_documents(documents(spark, data_dir).withColumn("held_out", fold == 1))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit to train on, and the counts that say so."""
    return quality.judge(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones have too, in strings of 50 bytes or more."""
    return repeats.repeats_report(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024."""
    return packing.packed_documents(documents(spark, data_dir))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, with equal counts in all 24 shards."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    crc = F.crc32(F.coalesce("text", F.lit("")))
    rows = materialize(documents(spark, data_dir).select("doc_id", size.alias("size"), crc.alias("text_crc32"), sharding.text_key().alias("key")))
    grown = F.lit(None).cast("int").alias("grown_shard")
    return sharding.shard_documents(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest components of each embedding, decorrelated and of equal variance."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages to take, by their URLs."""
    return url_filters.judge(spark.read.parquet(f"{data_dir}/pages.parquet"), SITE_RULES)
