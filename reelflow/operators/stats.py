"""Aggregate reports over ratings and the feed.

All aggregations are partial (map-side combine) before the shuffle, so a film
holding a tenth of all rows costs one row per map task. Top-k reports end in
a bounded sort (``orderBy().limit(k)``), which Spark runs as a per-task
top-k plus a final merge of at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.operators.ranking import running_max_before
from reelflow.sources.ratings import valid_ratings


def top_movies(rating_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k films with the most valid ratings (ties: lower id first).

    Columns: rank, movieId, n_ratings, sum_rating, avg_rating.
    """
    per_film = (valid_ratings(rating_rows).groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("n_ratings"),
                     F.sum("rating").cast("bigint").alias("sum_rating")))
    top = per_film.orderBy(F.col("n_ratings").desc(), F.col("item_id")).limit(k)
    order = Window.orderBy(F.col("n_ratings").desc(), F.col("item_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      F.col("item_id").cast("int").alias("movieId"), "n_ratings", "sum_rating",
                      (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"))


def top_movies_by_genre(rating_rows: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """Each genre's k most-rated films (valid ratings; ties: lower movieId).

    ``movies`` are parsed films (movieId, genre). Columns: genre, rank,
    movieId, n_ratings.
    """
    per_film = (valid_ratings(rating_rows).groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("n_ratings"))
                .select(F.col("item_id").cast("int").alias("movieId"), "n_ratings"))
    film_genres = movies.select("movieId", F.explode(F.array_distinct("genre")).alias("genre"))
    joined = per_film.join(film_genres, "movieId", "inner")
    order = Window.partitionBy("genre").orderBy(F.col("n_ratings").desc(), F.col("movieId"))
    ranked = joined.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("genre", F.col("rank").cast("int"), "movieId", "n_ratings")


def movie_rating_stats(rating_rows: DataFrame) -> DataFrame:
    """Per film with valid ratings: count, distinct raters, mean, extremes, time span."""
    return (valid_ratings(rating_rows).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.countDistinct("user_id").alias("n_users"),
                 F.avg("rating").alias("avg_rating"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                 F.min("unix_s").alias("first_s"), F.max("unix_s").alias("last_s"))
            .withColumnRenamed("item_id", "movieId")
            .withColumn("movieId", F.col("movieId").cast("int")))


def dataset_info(spark: SparkSession, users: DataFrame, movies: DataFrame,
                 rating_rows: DataFrame) -> DataFrame:
    """One row of totals: members, films, rating rows, distinct raters and rated films.

    Each total is a scalar subquery, evaluated once.
    """
    counts = rating_rows.agg(F.count(F.lit(1)).alias("n_ratings"),
                             F.countDistinct("user_id").alias("n_rating_users"),
                             F.countDistinct("item_id").alias("n_rating_items"))
    n_users = users.agg(F.count(F.lit(1))).scalar()
    n_items = movies.agg(F.count(F.lit(1))).scalar()
    return counts.select(n_users.alias("n_users"), n_items.alias("n_items"), "n_ratings",
                         "n_rating_users", "n_rating_items")


def approx_dataset_info(rating_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count plus HyperLogLog++ estimates of distinct members and films.

    With relative standard deviation ``rsd`` = 1%, a 5% error is five
    standard deviations; each task keeps a fixed-size sketch, so the cost is
    one pass with no shuffle of the ids.
    """
    return rating_rows.agg(F.count(F.lit(1)).alias("n_ratings"),
                           F.approx_count_distinct("user_id", rsd).alias("n_rating_users"),
                           F.approx_count_distinct("item_id", rsd).alias("n_rating_items"))


def duplicate_messages(feed: DataFrame) -> DataFrame:
    """Messages whose exact text occurs at a lower offset.

    Two steps keep the shuffled bytes small and the answer exact: a count
    per SHA-256 digest of the text (only the digest is shuffled, partially
    aggregated) finds the digests seen more than once; then only the
    messages with such a digest are grouped by their full text, so equal
    texts - not equal digests - decide. Columns: msg_offset, first_offset,
    n_copies.
    """
    keyed = (feed.where(F.col("msg_value").isNotNull() & (F.col("msg_value") != ""))
             .select("msg_offset", "msg_value", F.sha2(F.col("msg_value"), 256).alias("h")))
    repeated = (keyed.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("h"))
    candidates = keyed.join(repeated, "h", "left_semi")
    per_text = (candidates.groupBy("h", "msg_value")
                .agg(F.min("msg_offset").alias("first_offset"), F.count(F.lit(1)).alias("n_copies"))
                .where(F.col("n_copies") > 1))
    return (candidates.join(per_text, ["h", "msg_value"], "inner")
            .where(F.col("msg_offset") > F.col("first_offset"))
            .select("msg_offset", "first_offset", "n_copies"))


def member_activity(rating_rows: DataFrame) -> DataFrame:
    """Per member with valid ratings: rows, distinct films, mean rating, first and last time."""
    return (valid_ratings(rating_rows).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.countDistinct("item_id").alias("n_films"),
                 F.avg("rating").alias("avg_rating"),
                 F.min("unix_s").alias("first_s"), F.max("unix_s").alias("last_s"))
            .select(F.col("user_id").cast("int").alias("userId"), "n_ratings", "n_films",
                    "avg_rating", "first_s", "last_s"))


def feed_lag(valid: DataFrame, threshold_ms: int = 3_600_000) -> DataFrame:
    """Valid messages whose rating time is more than ``threshold_ms`` behind the
    newest rating time seen at a lower offset (late documents).

    ``valid`` holds parsed valid messages. Columns: msg_offset, movieId,
    userId, timestamp, prior_max (newest earlier rating time), lag_ms.
    The lag distribution sizes the watermark a time-windowed stream needs.
    """
    timed = valid.where(F.col("timestamp").isNotNull()).select(
        "msg_offset", "movieId", "userId", "timestamp")
    with_prior = running_max_before(timed, "msg_offset", "timestamp")
    lag = F.try_subtract(F.col("prior_max"), F.col("timestamp"))
    return (with_prior.withColumn("lag_ms", lag)
            .where(F.col("lag_ms") > threshold_ms)
            .select("msg_offset", "movieId", "userId", "timestamp", "prior_max", "lag_ms"))


def audience_report(documents: DataFrame) -> DataFrame:
    """Ratings, members and mean rating by genre, gender and occupation, with every subtotal.

    Rating documents are first added up per member, so the subtotals are built
    from those rows. A film counts once under each of its genres, and once
    where genre is left out. Columns: by_genre, by_gender, by_function (which
    values a row is for), genre, gender, function, n_ratings, n_members,
    avg_rating.
    """
    rated = documents.where(F.col("rating").between(1, 5)).select("genre", "gender", "function", "userId", "rating")

    def subtotals(rows: DataFrame, *kept: str) -> DataFrame:
        per_member = (rows.groupBy(*kept, "gender", "function", "userId")
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
        sets = [[*kept, *more] for more in ((), ("gender",), ("function",), ("gender", "function"))]
        return per_member.groupingSets(sets, *kept, "gender", "function").agg(
            (F.grouping("gender") == 0).alias("by_gender"), (F.grouping("function") == 0).alias("by_function"),
            F.sum("n").alias("n_ratings"), F.countDistinct("userId").alias("n_members"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"))

    by_genre = subtotals(rated.withColumn("genre", F.explode(F.array_distinct("genre"))), "genre")
    whole = subtotals(rated.drop("genre")).withColumn("genre", F.lit(None).cast("string"))
    return (by_genre.withColumn("by_genre", F.lit(True)).unionByName(whole.withColumn("by_genre", F.lit(False)))
            .select("by_genre", "by_gender", "by_function", "genre", "gender", "function",
                    "n_ratings", "n_members", "avg_rating"))


HOUR_MS = 3_600_000


def late_messages_dropped(timed: DataFrame, delay_ms: int = 6 * HOUR_MS) -> DataFrame:
    """Messages that an hourly count with a watermark would drop, were each day one micro-batch.

    ``timed`` has msg_offset, msg_ts and timestamp (rating time). A day's
    watermark is the newest rating time of all earlier days minus
    ``delay_ms``; a message is dropped when its hour ended by then. Columns:
    msg_offset, batch_day, timestamp, watermark_ms.
    """
    timed = timed.withColumn("batch_day", F.to_date("msg_ts"))
    earlier = Window.orderBy("batch_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (timed.groupBy("batch_day").agg(F.max("timestamp").alias("newest"))
            .select("batch_day", (F.max("newest").over(earlier) - delay_ms).alias("watermark_ms")))
    hour = F.try_subtract(F.col("timestamp"), F.pmod("timestamp", F.lit(HOUR_MS)))
    return (timed.join(days, "batch_day").where(hour <= F.col("watermark_ms") - HOUR_MS)
            .select("msg_offset", "batch_day", "timestamp", "watermark_ms"))


# 2^14 registers: distinct counts are off by less than 1% in two of three cases.
SKETCH_BITS = 14


def daily_audience(rating_rows: DataFrame) -> DataFrame:
    """One small summary per UTC day with valid ratings: n_ratings and sketches of its members and films."""
    day = F.date_from_unix_date(F.floor(F.col("unix_s") / 86400).cast("int"))
    return valid_ratings(rating_rows).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("members"),
        F.hll_sketch_agg("item_id", F.lit(SKETCH_BITS)).alias("films"))


def _totals() -> list[Column]:
    distinct = lambda sketch: F.hll_sketch_estimate(F.hll_union_agg(sketch))
    return [F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"), distinct("members").alias("n_members"),
            distinct("films").alias("n_films")]


def period_audience(summaries: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """One row: ratings, members and films of the days from ``first_day`` to ``last_day``, from ``daily_audience``."""
    return summaries.where(F.col("day").between(first_day, last_day)).agg(*_totals())


def audience_trend(summaries: DataFrame, lengths: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For each summarised day and each of ``lengths``: ratings, members and films of the days up to it.

    Each summary is handed to the days that it counts for, so the work grows
    with the number of days alone. Columns: day, n_days, n_ratings, n_members,
    n_films.
    """
    n_days = F.explode(F.array(*(F.lit(n) for n in sorted(set(lengths))))).alias("n_days")
    handed = (summaries.select("*", n_days)
              .withColumn("day", F.explode(F.transform(F.sequence(F.lit(0), F.col("n_days") - 1),
                                                       lambda later: F.date_add(F.col("day"), later)))))
    return (handed.join(summaries.select("day"), "day", "left_semi").groupBy("day", "n_days").agg(*_totals()))
