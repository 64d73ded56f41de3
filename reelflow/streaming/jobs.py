"""Streaming jobs over the feed table: ingest, keyed tables, live ranking,
console debugging.

Each job streams the feed from the Parquet table (the same shape a message
broker source gives), processes every message available now with an
``availableNow`` trigger and a checkpoint under the session's checkpoint
folder, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.operators.documents import MOVIE_DOC, RATING_DOC, USER_DOC, all_in_one_rows
from reelflow.operators.latest import latest_by
from reelflow.functions.time import MAX_TEXT_MS, MIN_TEXT_MS
from reelflow.plans.sql_parts import MESSAGES, with_ctes
from reelflow.session import materialize, new_run_folder
from reelflow.sources.feed import TOPIC_POSITION, is_valid, parse_messages, read_topic_stream
from reelflow.sources.tables import read_if_written, table_path
from reelflow.streaming import ingest

TOP_N = 10


def feed_source_path(root: str, table: str = "feed_messages") -> str:
    """The feed table, or another one, as a stream source path.

    The file source takes a folder or a glob; turning the last character of
    the table path into a one-character class makes a glob that matches the
    table whether it is one file or a folder of files.
    """
    path = table_path(root, table)
    return f"{path[:-1]}[{path[-1]}]"


def ingest_feed(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                wanted: tuple[str, ...] = ingest.TABLES) -> ingest.FeedTables:
    """Stream the whole feed into a fresh set of the ``wanted`` tables; return their layout."""
    tables = ingest.FeedTables(new_run_folder(spark, "feed_tables"))
    ingest.run_ingest(spark, feed_source_path(root), tables, max_files_per_trigger, wanted=wanted)
    return tables


def consume_feed(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the feed into the four tables and the quarantine; return all-in-one."""
    tables = ingest_feed(spark, root)
    return ingest.read_table(spark, tables, "all_in_one")


def consume_topic(spark: SparkSession, root: str) -> DataFrame:
    """Ingest a topic with several partitions into the four tables and the quarantine; return the ratings.

    The newest record of a member and film wins by its append time, however
    late or in whatever order the partitions are read.
    """
    tables = ingest.FeedTables(new_run_folder(spark, "topic_tables"), TOPIC_POSITION)
    ingest.ingest_available(read_topic_stream(spark, feed_source_path(root, "topic_records")), tables)
    return ingest.read_table(spark, tables, "ratings").select(
        "movieId", "userId", "rating", "rating_date", "msg_offset.topic_partition", "msg_offset.topic_offset",
        "msg_offset.append_ts")


def upsert_movies(spark: SparkSession, root: str) -> DataFrame:
    """The movies table after streaming the whole feed."""
    return ingest.read_table(spark, ingest_feed(spark, root, wanted=("movies",)), "movies")


def upsert_users(spark: SparkSession, root: str) -> DataFrame:
    """The users table after streaming the whole feed."""
    return ingest.read_table(spark, ingest_feed(spark, root, wanted=("users",)), "users")


def upsert_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The ratings table after streaming the whole feed."""
    return ingest.read_table(spark, ingest_feed(spark, root, wanted=("ratings",)), "ratings")


def append_all_in_one(spark: SparkSession, root: str) -> DataFrame:
    """The all-in-one table after streaming the whole feed (every valid message once)."""
    return ingest.read_table(spark, ingest_feed(spark, root, wanted=("all_in_one",)), "all_in_one")


def fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four tables one fan-out stream leaves behind."""
    tables = ingest_feed(spark, root)
    counts = [ingest.read_table(spark, tables, name)
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows")
              for name in ingest.TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def track_top_movies(spark: SparkSession, source_path: str, folder: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Stream the feed at ``source_path`` into running per-film counts under ``folder``.

    The running aggregate lives in the state store (checkpointed, so a
    restart neither loses nor double-counts messages). Each batch emits only
    the films whose counts changed (update mode) to ``counts/batch_id=N``.
    """
    stream = ingest.feed_stream(spark, source_path, max_files_per_trigger)
    valid = parse_messages(stream).where(is_valid())
    counts = valid.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_messages"),
                                          F.avg("rating").alias("avg_rating"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda df, i: _write_changes(df, i, f"{folder}/counts"))
             .option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


COUNTS_SCHEMA = "movieId int, n_messages bigint, avg_rating double, batch_id bigint"
WINDOWS_SCHEMA = "window_start timestamp, window_end timestamp, n_ratings bigint, avg_rating double, batch_id bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stream's output table, or an empty one when no batch has written yet."""
    written = read_if_written(spark, path)
    return spark.createDataFrame([], schema) if written is None else written


def read_top_movies(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The current top-n films: each film's count from its newest batch, bounded sort."""
    counts = _read_or_empty(spark, f"{folder}/counts", COUNTS_SCHEMA)
    current = latest_by(counts, ["movieId"], "batch_id", ["movieId", "n_messages", "avg_rating"])
    top = current.orderBy(F.col("n_messages").desc(), F.col("movieId")).limit(n)
    order = Window.orderBy(F.col("n_messages").desc(), F.col("movieId"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "movieId",
                      "n_messages", "avg_rating")


def stream_top_movies(spark: SparkSession, root: str, n: int = TOP_N,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Live Top Movies over the feed table: message count and mean rating per film."""
    folder = new_run_folder(spark, "stream_top_movies")
    track_top_movies(spark, feed_source_path(root), folder, max_files_per_trigger)
    return read_top_movies(spark, folder, n)


def _show_batch(batch: DataFrame, batch_id: int, log_path: str, rows: int) -> None:
    valid = parse_messages(batch.select("msg_offset", "msg_key", "msg_value")).where(is_valid())
    docs = materialize(all_in_one_rows(valid).withColumn(
        "id", F.concat_ws("", F.col("movieId").cast("string"), F.col("userId").cast("string"))), "shown_batches")
    views = {"movies": docs.select(*MOVIE_DOC).where((F.col("release_date") != "") & (F.col("url") != "")),
             "users": docs.select(*USER_DOC),
             "ratings": docs.select(*RATING_DOC)}
    counts = []
    for name, view in views.items():
        print(f"-- batch {batch_id}: {name}")
        view.show(rows, truncate=False)
        counts.append(view.agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(batch_id).cast("bigint").alias("batch_id"),
                              F.lit(name).alias("table_name"), "n_rows"))
    log = counts[0].unionByName(counts[1]).unionByName(counts[2])
    log.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def debug_console_sink(spark: SparkSession, root: str, rows: int = 20,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Print each micro-batch's movies, users and ratings documents to the console.

    Returns the per-batch row counts of what was shown (batch_id, table_name, n_rows).
    """
    folder = new_run_folder(spark, "debug_console_sink")
    stream = ingest.feed_stream(spark, feed_source_path(root), max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, i: _show_batch(df, i, f"{folder}/log", rows))
             .option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(f"{folder}/log").select("batch_id", "table_name", "n_rows")


def rating_windows(valid: DataFrame, width: str = "1 hour") -> DataFrame:
    """Count and mean rating per window of rating time, of every timed message in ``valid``.

    There is no watermark: rating times reach back days, and a message counts
    however late it comes. The state holds one row per window, which grows
    with the time span of the feed and not with its size.
    """
    timed = valid.where(F.col("timestamp").between(MIN_TEXT_MS, MAX_TEXT_MS)).withColumn(
        "event_time", F.timestamp_millis(F.col("timestamp")))
    return (timed.groupBy(F.window("event_time", width))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "n_ratings", "avg_rating"))


def track_rating_windows(spark: SparkSession, source_path: str, folder: str, width: str = "1 hour",
                         max_files_per_trigger: int | None = None) -> None:
    """Stream the windows that each batch changed to ``folder/windows/batch_id=N``."""
    stream = ingest.feed_stream(spark, source_path, max_files_per_trigger)
    windows = rating_windows(parse_messages(stream).where(is_valid()), width)
    query = (windows.writeStream.outputMode("update")
             .foreachBatch(lambda df, i: _write_changes(df, i, f"{folder}/windows"))
             .option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_rating_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every window as its newest batch left it."""
    columns = ["window_start", "window_end", "n_ratings", "avg_rating"]
    return latest_by(_read_or_empty(spark, f"{folder}/windows", WINDOWS_SCHEMA), ["window_start"], "batch_id", columns)


def ratings_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rating counts and means over the feed; every timed valid message counts once."""
    folder = new_run_folder(spark, "ratings_per_hour")
    track_rating_windows(spark, feed_source_path(root), folder)
    return read_rating_windows(spark, folder)


# DuckDB statements of what the jobs above return once the whole feed is streamed.
TABLE_SIZES_SQL = with_ctes(MESSAGES) + """
SELECT 'movies' AS table_name, count(*) AS n_rows FROM feed_movies
UNION ALL SELECT 'users', count(*) FROM feed_users
UNION ALL SELECT 'ratings', count(*) FROM (SELECT DISTINCT movieId, userId FROM valid)
UNION ALL SELECT 'all_in_one', count(*) FROM valid"""

TOP_MOVIES_BY_MESSAGES_SQL = with_ctes(MESSAGES) + """
SELECT CAST(row_number() OVER (ORDER BY n_messages DESC, movieId) AS INTEGER) AS rank, movieId,
       n_messages, avg_rating
FROM (SELECT movieId, count(*) AS n_messages, avg(rating) AS avg_rating FROM valid GROUP BY movieId)
ORDER BY n_messages DESC, movieId LIMIT 10"""

TOPIC_RATINGS_SQL = with_ctes(MESSAGES.replace(
    "FROM feed_messages", "FROM (SELECT record_no AS msg_offset, msg_key, msg_value FROM topic_records)")) + """
SELECT v.movieId, v.userId, v.rating,
       strftime(make_timestamp(v."timestamp" // 1000 * 1000000), '%Y-%m-%d %H:%M:%S') AS rating_date,
       t.topic_partition, t.topic_offset, t.append_ts
FROM valid v JOIN topic_records t ON t.record_no = v.msg_offset
QUALIFY row_number() OVER (PARTITION BY v.movieId, v.userId ORDER BY t.append_ts DESC, t.topic_partition DESC,
                                                                    t.topic_offset DESC, t.record_no DESC) = 1"""
