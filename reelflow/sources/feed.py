"""The message feed: (msg_offset, msg_key, msg_value, msg_ts) rows.

``msg_value`` should be one JSON object holding a rating document. It is
parsed permissively with the declared message schema: a value of the wrong
JSON type leaves that field null (a number in a text field becomes its text),
unknown keys are ignored, and anything that is not one JSON object (null,
empty, truncated, a JSON string, an array) leaves all fields null. A message
is valid when its film and member ids are both present; the rest go to a
quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.schemas import FEED_SCHEMA, MESSAGE_SCHEMA, TOPIC_SCHEMA
from reelflow.sources.tables import table_path


# Most bytes of message files that one micro-batch reads.
BATCH_BYTES = 64 * 2**30

# Strict JSON: no single-quoted strings, no NaN or Infinity as numbers.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# What a text must hold for a second array element, null, to come from the text itself.
_CLOSED_INSIDE = r"\}\s*,\s*null\s*\]"


def one_object(value: Column, schema: T.DataType) -> Column:
    """``value`` parsed by ``schema`` if it is exactly one JSON object, else null.

    The text is parsed as the first of two array elements, the second being
    null. The parser stops at the bracket that closes the array, so a bracket
    after the object would hide whatever follows it; then the second element
    is missing. The rare text that brings that element along as well must also
    parse as the value of a field.
    """
    bare = F.btrim(value, F.lit(" \t\r\n"))
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit(",null]")), T.ArrayType(schema), JSON_OPTIONS)
    whole = ~value.rlike(_CLOSED_INSIDE) | F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    alone = F.transform(F.array(parsed), lambda p: F.when(
        bare.startswith("{") & bare.endswith("}") & (F.size(p) == 2) & F.get(p, F.lit(1)).isNull() & whole,
        F.get(p, F.lit(0))))
    return F.get(alone, F.lit(0))


def parsed_value(value: Column) -> Column:
    """A message value parsed with the declared schema."""
    return one_object(value, MESSAGE_SCHEMA)


def _fields(value: Column) -> Column:
    """The parsed fields as generator output: one row per message, each field once.

    Emitting the struct through a one-element ``inline`` keeps filters on the
    fields above the parse, so every message is parsed once; selecting
    ``from_json(...).field`` instead lets the optimizer push each field test
    below the projection as a parse of its own.
    """
    return F.inline(F.array(parsed_value(value)))


# Fields declared as text: a JSON string or number there is kept as text; a
# boolean, array or object makes the field null.
TEXT_FIELDS = ("function", "gender", "name", "number", "release_date", "url")


def _text_only(name: str) -> Column:
    """The parsed text of field ``name``, null when the JSON value is not a string or number.

    The JSON parser renders any value as text for a text field. Only values
    that can come from a boolean, array or object ('true', 'false', '{...',
    '[...') are looked at again, through the variant type of the field, so
    the second parse runs on those few rows alone.
    """
    text = F.col(name)
    suspicious = text.isin("true", "false") | text.startswith("{") | text.startswith("[")
    kind = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(F.col("msg_value")), f"$.{name}", "variant"))
    not_text = F.coalesce((kind == "BOOLEAN") | kind.startswith("ARRAY") | kind.startswith("OBJECT"),
                          F.lit(False))
    return F.when(suspicious & not_text, F.lit(None).cast("string")).otherwise(text).alias(name)


def _typed(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    fields = [_text_only(f) if f in TEXT_FIELDS else F.col(f) for f in MESSAGE_SCHEMA.fieldNames()]
    return parsed.select(*keep, *fields)


def parse_messages(feed: DataFrame) -> DataFrame:
    """msg_offset, msg_key and the twelve typed document fields of every message."""
    parsed = feed.select("msg_offset", "msg_key", "msg_value", _fields(F.col("msg_value")))
    return _typed(parsed, ("msg_offset", "msg_key"))


def is_valid() -> Column:
    """A parsed message is valid when movieId and userId are both present."""
    return F.col("movieId").isNotNull() & F.col("userId").isNotNull()


def valid_messages(feed: DataFrame) -> DataFrame:
    """Parsed messages with both ids present; repeats keep all their rows."""
    return parse_messages(feed).where(is_valid())


def rating_times(feed: DataFrame) -> DataFrame:
    """msg_offset, msg_ts and timestamp of the valid messages that have a rating time."""
    parsed = feed.select("msg_offset", "msg_ts", _fields(F.col("msg_value")))
    return (parsed.where(is_valid() & F.col("timestamp").isNotNull())
            .select("msg_offset", "msg_ts", "timestamp"))


def _is_object(value: Column) -> Column:
    """True when the text is exactly one JSON object ('{}' included)."""
    return one_object(value, T.MapType(T.StringType(), T.StringType())).isNotNull()


def quarantine_reason() -> Column:
    """Why a parsed message (movieId, userId, msg_value) is unusable, null if it is usable."""
    return (F.when(is_valid(), F.lit(None).cast("string"))
            .when(F.col("msg_value").isNull() | ~_is_object(F.col("msg_value")), "not_object")
            .when(F.col("movieId").isNull(), "no_movie")
            .otherwise("no_user"))


def parse_with_value(feed: DataFrame, *more: str) -> DataFrame:
    """``parse_messages`` plus the raw msg_value and ``more`` columns of the feed."""
    kept = ("msg_offset", "msg_key", "msg_value", *more)
    return _typed(feed.select(*kept, _fields(F.col("msg_value"))), kept)


def quarantine_messages(feed: DataFrame) -> DataFrame:
    """Messages that cannot be used: msg_offset, the raw msg_value and a reason.

    reason is 'not_object' (null, empty, truncated, a JSON string or array),
    else 'no_movie' (movieId missing, null or of another type), else 'no_user'.
    The object check runs only on the rows that fail the id check.
    """
    ids = F.inline(F.array(one_object(
        F.col("msg_value"), T.StructType().add("movieId", T.IntegerType()).add("userId", T.IntegerType()))))
    with_ids = feed.select("msg_offset", "msg_value", ids)
    return (with_ids.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
            .select("msg_offset", "msg_value", "reason"))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed table as a batch DataFrame."""
    return spark.read.parquet(table_path(root, "feed_messages"))


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     columns: tuple[str, ...] = ("msg_offset", "msg_key", "msg_value")) -> DataFrame:
    """The feed as a stream over Parquet message files (offsets, keys, values).

    A batch holds at most ``max_files_per_trigger`` files, or files of about
    ``BATCH_BYTES`` when no number is given.

    In production the same shape comes from a message broker
    (``read_kafka_stream``); any source giving (msg_offset, msg_key,
    msg_value) rows works with the ingest jobs.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(path).select(*columns)


#: Type of a message's place in a topic with several partitions.
TOPIC_POSITION = "struct<append_ts: timestamp, topic_partition: int, topic_offset: bigint, record_no: bigint>"


def topic_messages(records: DataFrame) -> DataFrame:
    """Records of a topic as (msg_offset, msg_key, msg_value) rows for the ingest jobs.

    Offsets repeat across partitions, so ``msg_offset`` is a struct here. It
    orders records by append time, then partition, offset and record number,
    whatever the order in which they are read.
    """
    return records.select(F.struct("append_ts", "topic_partition", "topic_offset", "record_no").alias("msg_offset"),
                          "msg_key", "msg_value")


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records in Parquet files as a stream of messages."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return topic_messages(spark.readStream.schema(TOPIC_SCHEMA).option(*limit).parquet(path))


def kafka_records(raw: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source as topic records; partition and offset tell them apart."""
    return raw.select(F.lit(0).cast("long").alias("record_no"), F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("topic_offset"), F.col("timestamp").alias("append_ts"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic of any number of partitions as a stream of messages.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return topic_messages(kafka_records(raw))
