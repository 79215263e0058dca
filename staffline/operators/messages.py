"""Chat moderation: parse topic records, flag messages that contain a flag word.

The same functions serve the batch jobs and the streaming query. A message is
flagged when one of its white-space separated tokens equals a word found in
both the marked list and the vocabulary; the check is a built-in array
expression, so no Python worker is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.functions.columns import lenient_integer, token_list, tokens

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("sender", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
MESSAGE_COLUMNS = ["sender_id", "receiver_id", "msg_text", "is_flagged", "msg_timestamp"]
RECORD_VALUES = "array<struct<sender string, receiver string, message variant>>"
# Above this many flag words the word set is matched with a join instead of an
# inline array literal.
INLINE_WORD_LIMIT = 20000
DEFAULT_TOPIC = "staff-chat"


def flag_words(lists: DataFrame, marked: str = "marked", vocab: str = "vocab") -> DataFrame:
    """Words present in both lists, compared exactly (case, white space and form matter).

    One aggregate over the exploded lists (partial on the map side) instead of
    two distincts and an intersect.
    """
    arr = F.from_json(F.col("body"), T.ArrayType(T.StringType()))
    words = (
        lists.where(F.col("list_name").isin(marked, vocab))
        .select("list_name", F.explode(arr).alias("word"))
        .where(F.col("word").isNotNull())
    )
    return (
        words.groupBy("word")
        .agg(
            F.max(F.col("list_name") == marked).alias("_in_marked"),
            F.max(F.col("list_name") == vocab).alias("_in_vocab"),
        )
        .where(F.col("_in_marked") & F.col("_in_vocab"))
        .select("word")
    )


def _objects(records: DataFrame) -> DataFrame:
    """Each record with its value's fields as ``m``, null unless the value is one JSON object and nothing else."""
    # Inside brackets, text after the object makes the array invalid or longer than one. The
    # generator and its lambda variable keep the optimizer from parsing a value twice.
    listed = F.from_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]")), RECORD_VALUES)
    alone = F.transform(F.array(listed), lambda values: F.when(F.size(values) == 1, values[0]))
    return records.select("*", F.explode(alone).alias("m"))


def _message_fields() -> dict[str, Column]:
    """Sender, receiver and text of a parsed value; null where the value has no valid one."""
    return {
        "sender_id": lenient_integer("m.sender", "bigint"),
        "receiver_id": lenient_integer("m.receiver", "bigint"),
        "msg_text": F.when(F.schema_of_variant("m.message") == "STRING", F.col("m.message").cast("string")),
    }


def parse_records(records: DataFrame) -> DataFrame:
    """Topic records to typed messages; records without a valid sender, receiver or text drop out.

    JSON numbers become text and then whole numbers. A value must be one JSON object
    and nothing else, and its message a JSON string. The record timestamp is the message time.
    """
    extra = [c for c in ("partition", "offset") if c in records.columns]
    fields = _message_fields()
    typed = [value.alias(name) for name, value in fields.items()]
    return _objects(records).select(*typed, F.col("timestamp").alias("msg_timestamp"), *extra).dropna(subset=list(fields))


def rejected_records(records: DataFrame) -> DataFrame:
    """The records that :func:`parse_records` drops, values included, with the ``reasons``."""
    invalid = zip(("sender_invalid", "receiver_invalid", "message_invalid"), _message_fields().values())
    broken = F.array_compact(F.array(*[F.when(value.isNull(), name) for name, value in invalid]))
    reasons = F.when(F.col("m").isNull(), F.array(F.lit("not_json_object"))).otherwise(broken)
    return _objects(records).select("topic", "partition", "offset", "timestamp", "value", reasons.alias("reasons")).where("size(reasons) > 0")


def inline_words(words: DataFrame, limit: int = INLINE_WORD_LIMIT) -> list[str] | None:
    """The flag words as a list when there are at most ``limit``, else None.

    Word lists are small configuration files; the bound is checked before
    anything is brought to the driver.
    """
    found = words.limit(limit + 1).collect()
    if len(found) > limit:
        return None
    return sorted(r.word for r in found)


def flag_expression(words: list[str]) -> Column:
    """True when a token of ``msg_text`` is one of ``words``; empty text is False."""
    if not words:
        return F.lit(False)
    # a set of literals: the cost of a token doesn't grow with the number of words
    return F.coalesce(F.exists(token_list("msg_text"), lambda token: token.isin(words)), F.lit(False))


def moderate(messages: DataFrame, words: DataFrame, words_inline: list[str] | None = None) -> DataFrame:
    """Typed messages with ``is_flagged``.

    With a bounded word set (the normal case) the flag is one array expression
    per row; a very large word set is joined with the tokens.
    """
    listed = words_inline if words_inline is not None else inline_words(words)
    if listed is not None:
        return messages.withColumn("is_flagged", flag_expression(listed)).select(
            *MESSAGE_COLUMNS, *[c for c in messages.columns if c not in MESSAGE_COLUMNS]
        )
    return moderate_by_join(messages, words)


def moderate_by_join(messages: DataFrame, words: DataFrame) -> DataFrame:
    """The same without bringing the words to the driver: tokens are joined with them."""
    keyed = messages.withColumn("_mid", F.monotonically_increasing_id())
    hits = (
        keyed.select("_mid", F.explode(tokens("msg_text")).alias("word"))
        .join(words, "word", "left_semi")
        .select("_mid")
        .distinct()
        .withColumn("is_flagged", F.lit(True))
    )
    return (
        keyed.join(hits, "_mid", "left")
        .withColumn("is_flagged", F.coalesce(F.col("is_flagged"), F.lit(False)))
        .drop("_mid")
        .select(*MESSAGE_COLUMNS, *[c for c in messages.columns if c not in MESSAGE_COLUMNS])
    )


def daily_strike_counts(moderated: DataFrame) -> DataFrame:
    """Flagged messages per sender and UTC day, with the time of the last one."""
    return (
        moderated.where("is_flagged")
        .groupBy(F.col("sender_id").alias("employee_id"), F.to_date("msg_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("strike_count"), F.max("msg_timestamp").alias("last_strike_at"))
    )


def strikes_with_resends(moderated: DataFrame) -> DataFrame:
    """Daily strike counts with messages that were sent again: ``strike_count`` counts each time, ``sent_once`` only the first."""
    sent = moderated.where("is_flagged").groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("times"))
    return sent.groupBy(F.col("sender_id").alias("employee_id"), F.to_date("msg_timestamp").alias("day")).agg(
        F.sum("times").alias("strike_count"), F.count(F.lit(1)).alias("sent_once"), F.max("msg_timestamp").alias("last_strike_at")
    )


def top_offenders(moderated: DataFrame, top: int = 10) -> DataFrame:
    """Senders ranked by flagged messages; ties at the boundary all kept.

    The ranking window runs over one row per sender after a partial aggregate;
    ``rank() <= top`` lets Spark keep only the leading rows of each partition
    before the single-partition sort.
    """
    per_sender = (
        moderated.where("is_flagged")
        .groupBy(F.col("sender_id").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("flagged_messages"))
    )
    ranked = per_sender.withColumn("rank", F.rank().over(Window.orderBy(F.desc("flagged_messages"))))
    return ranked.where(F.col("rank") <= top).select("employee_id", "flagged_messages", F.col("rank").cast("int"))


def word_usage(moderated: DataFrame, words: DataFrame, words_inline: list[str] | None = None) -> DataFrame:
    """Per flag word: messages having it as a token (once per message) and distinct senders."""
    listed = words_inline if words_inline is not None else inline_words(words)
    if listed is not None:
        arr = F.array(*[F.lit(w) for w in listed]) if listed else F.array().cast("array<string>")
        hits = moderated.select("sender_id", F.explode(F.array_intersect(tokens("msg_text"), arr)).alias("word"))
    else:
        hits = (
            moderated.withColumn("_mid", F.monotonically_increasing_id())
            .select("_mid", "sender_id", F.explode(tokens("msg_text")).alias("word"))
            .join(words, "word", "left_semi")
            .drop("_mid")
        )
    usage = hits.groupBy("word").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("sender_id").alias("senders")
    )
    return words.join(usage, "word", "left").select(
        "word",
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce(F.col("senders"), F.lit(0)).cast("bigint").alias("senders"),
    )


def approx_senders_by_day(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders per UTC day (HyperLogLog++, relative error about ``rsd``)."""
    return messages.groupBy(F.to_date("msg_timestamp").alias("day")).agg(
        F.approx_count_distinct("sender_id", rsd).cast("double").alias("approx_senders")
    )


def retained_messages(moderated: DataFrame, as_of) -> DataFrame:
    """Messages left after the retention purge of ``as_of``: those dated ``as_of`` or later."""
    midnight = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    return moderated.where(F.col("msg_timestamp") >= F.lit(midnight)).select(*MESSAGE_COLUMNS)


# ------------------------------------------------------------ message files


OUTBOX_ELEMENTS = "array<string>"
# VARIANT keeps strings strings and numbers numbers.
PUBLISHED_VALUE = "sender variant, receiver variant, message variant"


def read_message_files(outbox: DataFrame) -> DataFrame:
    """One row per object of each file's JSON array, with its 0-based position.

    A file is split first and each object parsed alone, so one odd object doesn't
    lose its file. ``unreadable_files`` lists files that hold no JSON array.
    """
    elements = outbox.select("file_name", F.posexplode(F.from_json("body", OUTBOX_ELEMENTS)).alias("position", "element"))
    return elements.withColumn("m", F.from_json("element", MESSAGE_SCHEMA)).select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        F.col("m.sender").alias("sender"),
        F.col("m.receiver").alias("receiver"),
        F.col("m.message").alias("message"),
    )


def unreadable_files(outbox: DataFrame) -> DataFrame:
    """Message files whose text isn't a JSON array; none of their messages can be read or published."""
    return outbox.where(F.from_json("body", OUTBOX_ELEMENTS).isNull()).select(
        "file_name", "file_time", F.length("body").cast("bigint").alias("characters")
    )


def encode_messages(outbox: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Topic records for every message object: no key, JSON value with exactly three fields.

    Each object is parsed alone; a missing or null field becomes JSON null.
    """
    elements = outbox.select(F.explode(F.from_json("body", OUTBOX_ELEMENTS)).alias("element"))
    value = F.to_json(F.from_json("element", PUBLISHED_VALUE), {"ignoreNullFields": "false"})
    return elements.select(F.lit(topic).alias("topic"), value.alias("value"))
