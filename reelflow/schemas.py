"""Declared schemas of the documents, feed messages and typed tables.

Schemas are always given, never inferred: inference costs an extra pass over
the input and changes with the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of one joined rating document as it travels on the feed.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("age", T.IntegerType()),
    T.StructField("function", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("genre", T.ArrayType(T.StringType())),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("userId", T.IntegerType()),
])

MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields]

# A joined document as written by the extractor: position plus film, rating
# and member fields.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("genre", T.ArrayType(T.StringType())),
    T.StructField("userId", T.IntegerType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("function", T.StringType()),
    T.StructField("number", T.StringType()),
])

DOCUMENT_FIELDS = [f.name for f in DOCUMENT_SCHEMA.fields]

# The all-in-one table: one row per valid feed message.
ALL_IN_ONE_FIELDS = [
    "msg_offset", "rating", "rating_date", "movieId", "userId", "age", "function",
    "gender", "zipCode", "title", "genre", "release_date", "url",
]

# Raw feed rows as they arrive (also the shape of replayed message files).
FEED_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

# Records of a topic with several partitions, numbered as they were read.
TOPIC_SCHEMA = T.StructType([
    T.StructField("record_no", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("append_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

# Date and time text formats of the typed tables.
RELEASE_DATE_FORMAT = "dd-MMM-yyyy"
RATING_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
