"""Streaming jobs that depend on when a rating was made or sent.

Every batch overwrites its own folders, so a batch that is retried after a
failure leaves nothing twice, and the checkpoint of each stream makes a restart
go on after the last finished batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.time import MAX_TEXT_MS, MIN_TEXT_MS
from reelflow.operators.documents import all_in_one_rows
from reelflow.operators.history import GAP_MS, sittings, versions, with_version_start
from reelflow.plans.sql_parts import MESSAGES, with_ctes
from reelflow.schemas import ALL_IN_ONE_FIELDS
from reelflow.session import new_run_folder
from reelflow.sources.feed import is_valid, parse_messages, parse_with_value, read_feed_stream
from reelflow.sources.tables import read_if_written
from reelflow.streaming import ingest
from reelflow.streaming.jobs import feed_source_path, ingest_feed

HOUR_MS = 3_600_000
LATE_AFTER_MS = 6 * HOUR_MS
RETRY_WITHIN_S = 2 * 24 * 3600


def process_available(stream: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append") -> None:
    """Hand every batch that ``stream`` has now to ``each_batch``; return when all are done."""
    query = (stream.writeStream.foreachBatch(each_batch).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _of_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` left at ``path``.

    Batches take turns in two folders: the one before stays readable while a
    batch writes, and older ones are overwritten.
    """
    return read_if_written(spark, f"{path}/turn={(batch_id - 1) % 2}") if batch_id else None


def _leave(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")


# Hourly ratings, published once

def set_late_aside(batch: DataFrame, batch_id: int, folder: str, delay_ms: int) -> None:
    """Store a batch's timed messages, those of hours already final apart from the others.

    An hour is final when it ended at least ``delay_ms`` before the newest
    rating time of the batches so far.
    """
    spark = batch.sparkSession
    before = _of_batch(spark, f"{folder}/newest", batch_id)
    newest = before.first().newest if before is not None else None
    timed = parse_messages(batch.select("msg_offset", "msg_key", "msg_value")).where(
        is_valid() & F.col("timestamp").between(MIN_TEXT_MS, MAX_TEXT_MS))
    hour_end = F.col("timestamp") - F.pmod("timestamp", F.lit(HOUR_MS)) + HOUR_MS
    late = F.coalesce(hour_end <= F.lit(newest).cast("long") - delay_ms, F.lit(False))
    path = f"{folder}/timed/batch_id={batch_id}"
    timed.select("msg_offset", "timestamp", "rating", late.alias("late")).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.where("late").select("msg_offset", "timestamp").write.mode("overwrite").parquet(
        f"{folder}/set_aside/batch_id={batch_id}")
    _leave(stored.agg(F.greatest(F.max("timestamp"), F.lit(newest).cast("long")).alias("newest")),
           f"{folder}/newest", batch_id)


def publish_hours(spark: SparkSession, source_path: str, folder: str, delay_ms: int = LATE_AFTER_MS,
                  max_files_per_trigger: int | None = None) -> None:
    """Count the new messages at ``source_path`` and publish every hour that became final.

    The first stream sets aside messages of hours that are final. The second
    counts the others with a watermark: the engine gives an hour out once,
    when the watermark passes its end, and forgets it. It takes all that the
    first has stored as one batch, so that its watermark never runs ahead.
    """
    process_available(read_feed_stream(spark, source_path, max_files_per_trigger),
                      lambda batch, i: set_late_aside(batch, i, folder, delay_ms), f"{folder}/_checkpoint_messages")
    timed = (spark.readStream.schema("msg_offset bigint, timestamp bigint, rating double, late boolean")
             .parquet(f"{folder}/timed").where("NOT late").withColumn("at", F.timestamp_millis("timestamp")))
    hours = (timed.withWatermark("at", f"{delay_ms} milliseconds").groupBy(F.window("at", "1 hour"))
             .agg(F.count(F.lit(1)).alias("n_messages"), F.avg("rating").alias("avg_rating"))
             .select(F.col("window.start").alias("hour"), "n_messages", "avg_rating"))
    process_available(hours, lambda batch, i: batch.write.mode("overwrite").parquet(f"{folder}/hours/batch_id={i}"),
                      f"{folder}/_checkpoint_hours")


def publish_hourly_ratings(spark: SparkSession, root: str, delay_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Message count and mean rating of every final hour of the feed."""
    folder = new_run_folder(spark, "publish_hourly_ratings")
    publish_hours(spark, feed_source_path(root), folder, delay_ms)
    return spark.read.parquet(f"{folder}/hours").select("hour", "n_messages", "avg_rating")


# The log without retries

def log_batch(batch: DataFrame, batch_id: int, folder: str, delay_s: int) -> None:
    """Log a batch's valid messages whose text is neither repeated in it nor known from earlier ones.

    Known are the digests of texts whose first copy was sent at most
    ``delay_s`` before the newest message; the rest are forgotten.
    """
    spark = batch.sparkSession
    valid = parse_with_value(batch, "msg_ts").where(is_valid()).withColumn("digest", F.unhex(F.sha2("msg_value", 256)))
    first = (all_in_one_rows(valid, "msg_ts", "digest").groupBy("digest")
             .agg(F.min_by(F.struct(*ALL_IN_ONE_FIELDS, "msg_ts"), "msg_offset").alias("m")).select("digest", "m.*"))
    known = _of_batch(spark, f"{folder}/known", batch_id)
    if known is not None:
        first = first.join(known, "digest", "left_anti")
    path = f"{folder}/log/batch_id={batch_id}"
    first.write.mode("overwrite").parquet(path)
    seen = spark.read.parquet(path).select("digest", "msg_ts", F.lit(None).cast("timestamp").alias("newest"))
    if known is not None:
        seen = seen.unionByName(known)
    newest = F.greatest(batch.agg(F.max("msg_ts")).scalar(), seen.agg(F.max("newest")).scalar())
    _leave(seen.withColumn("newest", newest).where(F.col("msg_ts") >= F.col("newest") - F.make_dt_interval(secs=F.lit(delay_s))),
           f"{folder}/known", batch_id)


def log_new_messages(spark: SparkSession, source_path: str, folder: str, delay_s: int = RETRY_WITHIN_S,
                     max_files_per_trigger: int | None = None) -> None:
    """Append the new messages at ``source_path`` to the log under ``folder``, retries left out."""
    columns = ("msg_offset", "msg_key", "msg_value", "msg_ts")
    process_available(read_feed_stream(spark, source_path, max_files_per_trigger, columns),
                      lambda batch, i: log_batch(batch, i, folder, delay_s), f"{folder}/_checkpoint")


def log_without_retries(spark: SparkSession, root: str, delay_s: int = RETRY_WITHIN_S) -> DataFrame:
    """The all-in-one log of the feed without messages that the producer sent again."""
    folder = new_run_folder(spark, "log_without_retries")
    log_new_messages(spark, feed_source_path(root), folder, delay_s)
    return spark.read.parquet(f"{folder}/log").select(*ALL_IN_ONE_FIELDS)


# Sittings

def store_rating_times(spark: SparkSession, source_path: str, folder: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Append who rated what and when, of the new messages at ``source_path``, to ``folder``/points."""
    points = parse_messages(read_feed_stream(spark, source_path, max_files_per_trigger)).where(
        is_valid() & F.col("timestamp").isNotNull())
    process_available(points.select("userId", "movieId", "timestamp"), lambda batch, i: (
        batch.groupBy("userId", "movieId", "timestamp").agg(F.count(F.lit(1)).alias("n_messages"))
        .write.mode("overwrite").parquet(f"{folder}/points/batch_id={i}")), f"{folder}/_checkpoint")


def rating_sessions(spark: SparkSession, root: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Every member's sittings in the feed.

    The stream stores rating times only; sittings are found when they are read,
    so a late message extends or joins them like any other.
    """
    folder = new_run_folder(spark, "rating_sessions")
    store_rating_times(spark, feed_source_path(root), folder)
    return sittings(spark.read.parquet(f"{folder}/points"), gap_ms)


# History

FILM_FIELDS = ["title", "genre", "release_date", "url"]
MEMBER_FIELDS = ["age", "function", "gender", "zipCode"]


def write_history(log: DataFrame, folder: str) -> None:
    """Write the film versions, member versions and rated versions of the all-in-one ``log`` below ``folder``."""
    spark = log.sparkSession
    complete = F.coalesce((F.col("release_date") != "") & (F.col("url") != ""), F.lit(False))
    with_version_start(log, "movieId", FILM_FIELDS, complete).write.mode("overwrite").parquet(f"{folder}/rated")
    rated = spark.read.parquet(f"{folder}/rated")
    versions(rated, "movieId", FILM_FIELDS).write.mode("overwrite").parquet(f"{folder}/films")
    numbers = spark.read.parquet(f"{folder}/films").select("movieId", "from_offset", "version")
    rated.join(numbers, ["movieId", "from_offset"], "left").write.mode("overwrite").parquet(f"{folder}/rated_versions")
    members = with_version_start(log, "userId", MEMBER_FIELDS, F.lit(True))
    versions(members, "userId", MEMBER_FIELDS).write.mode("overwrite").parquet(f"{folder}/members")


def document_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every film document in the feed, with the ratings made while it was valid."""
    tables = ingest_feed(spark, root, wanted=("all_in_one",))
    folder = new_run_folder(spark, "document_history")
    write_history(ingest.read_table(spark, tables, "all_in_one"), folder)
    return spark.read.parquet(f"{folder}/films")


# DuckDB statements of what the jobs above return once the whole feed is streamed as one batch.
HOURLY_RATINGS_SQL = with_ctes(MESSAGES) + """,
timed AS (SELECT *, "timestamp" // 3600000 AS h FROM valid WHERE "timestamp" IS NOT NULL)
SELECT make_timestamp(h * 3600000000) AS hour, count(*) AS n_messages, avg(rating) AS avg_rating
FROM timed GROUP BY h HAVING (h + 1) * 3600000 <= (SELECT max("timestamp") FROM timed) - 21600000"""

RATING_SESSIONS_SQL = with_ctes(MESSAGES) + """,
timed AS (
  SELECT userId, movieId, "timestamp" AS ms,
         ms - lag(ms) OVER (PARTITION BY userId ORDER BY ms) <= 1800000 AS goes_on
  FROM valid WHERE ms IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY userId ORDER BY ms ROWS UNBOUNDED PRECEDING) AS n
  FROM timed
)
SELECT userId, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n_messages, count(DISTINCT movieId) AS n_films
FROM numbered GROUP BY userId, n"""

FILM_HISTORY_SQL = with_ctes(MESSAGES) + """,
complete AS (
  SELECT movieId, msg_offset, {'name': name, 'genre': genre, 'release_date': release_date, 'url': url} AS doc,
         lag(doc) OVER (PARTITION BY movieId ORDER BY msg_offset) AS earlier
  FROM valid WHERE release_date <> '' AND url <> ''
),
spans AS (
  SELECT movieId, doc, msg_offset AS from_offset, row_number() OVER film AS version, lead(msg_offset) OVER film AS to_offset
  FROM complete WHERE doc IS DISTINCT FROM earlier WINDOW film AS (PARTITION BY movieId ORDER BY msg_offset)
)
SELECT s.movieId, s.version, s.doc.name AS title, s.doc.genre AS genre, s.doc.release_date AS release_date,
       s.doc.url AS url, s.from_offset, s.to_offset, count(*) AS n_messages, avg(v.rating) AS avg_rating
FROM spans s JOIN valid v ON v.movieId = s.movieId AND v.msg_offset >= s.from_offset
                         AND (s.to_offset IS NULL OR v.msg_offset < s.to_offset)
GROUP BY ALL"""
