"""Reports and data-quality checks over the rating file and parsed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import latest, quality, similar, stats
from reelflow.plans import inputs
from reelflow.plans.sql_parts import (DOCUMENTS, GENRES, MESSAGES, OCCUPATIONS, TITLES, USERS, VALID_RATINGS,
                                      with_ctes)
from reelflow.session import materialize
from reelflow.sources.feed import rating_times
from reelflow.sources.tables import read_table


def top_movies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most-rated films."""
    return stats.top_movies(inputs.rating_rows(spark, root), k)


def top_movies_by_genre(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each genre's k most-rated films."""
    return stats.top_movies_by_genre(inputs.rating_rows(spark, root), inputs.films(spark, root), k)


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-film rating summary."""
    return stats.movie_rating_stats(inputs.rating_rows(spark, root))


def dataset_info(spark: SparkSession, root: str) -> DataFrame:
    """Members, films and ratings totals."""
    return stats.dataset_info(spark, inputs.members(spark, root), inputs.films(spark, root),
                              inputs.rating_rows(spark, root))


def approx_dataset_info(spark: SparkSession, root: str) -> DataFrame:
    """Row count plus sketch estimates of distinct members and films."""
    return stats.approx_dataset_info(inputs.rating_rows(spark, root))


def similar_films(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each film's k most similar films by the ratings of the members they share."""
    ratings = materialize(latest.latest_ratings(inputs.rating_rows(spark, root)).select("userId", "movieId", "rating"),
                          "similar_films")
    return similar.similar_films(ratings, k)


def member_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-member rating activity summary."""
    return stats.member_activity(inputs.rating_rows(spark, root))


def feed_lag(spark: SparkSession, root: str, threshold_ms: int = 3_600_000) -> DataFrame:
    """Feed messages arriving more than an hour behind the newest earlier rating time."""
    return stats.feed_lag(inputs.valid_feed(spark, root), threshold_ms)


def late_messages_dropped(spark: SparkSession, root: str, delay_ms: int = 6 * stats.HOUR_MS) -> DataFrame:
    """Feed messages that an hourly count with a watermark would drop, one micro-batch a day."""
    feed = read_table(spark, root, "feed_messages", "msg_offset", "msg_ts", "msg_value")
    return stats.late_messages_dropped(materialize(rating_times(feed), "rating_times"), delay_ms)


def audience_report(spark: SparkSession, root: str) -> DataFrame:
    """Who rates what: ratings by genre, gender and occupation with every subtotal."""
    return stats.audience_report(inputs.stored_documents(spark, root, "genre", "gender", "function", "userId", "rating"))


def audience_trend(spark: SparkSession, root: str, lengths: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Ratings, active members and rated films of the day, week and month up to each day, from stored daily summaries."""
    summaries = materialize(stats.daily_audience(inputs.rating_rows(spark, root)), "daily_audience")
    return stats.audience_trend(summaries, lengths)


def reconcile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every difference between the files' films and members and those of the site's tables."""
    listed = lambda films: films.withColumn("genre", F.array_join("genre", "|"))
    valid = materialize(inputs.valid_feed(spark, root), "reconciled_feed")
    films = quality.differences("movie", "movieId", listed(inputs.films(spark, root).withColumnRenamed("name", "title")),
                                listed(latest.movies_table(valid)), ["title", "genre", "release_date", "url"])
    members = quality.differences("user", "userId", inputs.members(spark, root).withColumnRenamed("number", "zipCode"),
                                  latest.users_table(valid), ["age", "function", "gender", "zipCode"])
    return films.union(members)


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One rating per member and film, the most recent."""
    return latest.latest_ratings(inputs.rating_rows(spark, root))


def active_users(spark: SparkSession, root: str,
                 min_films: int = quality.MIN_FILMS_PER_MEMBER) -> DataFrame:
    """Members who rated at least min_films distinct films."""
    return quality.active_users(inputs.rating_rows(spark, root), min_films)


def complete_users(spark: SparkSession, root: str) -> DataFrame:
    """Members with complete demographics."""
    return quality.complete_users(inputs.members(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the documented domains."""
    return quality.domain_violations(inputs.rating_rows(spark, root), inputs.members(spark, root),
                                     inputs.occupations(spark, root))


def id_density(spark: SparkSession, root: str) -> DataFrame:
    """Whether member and film ids run 1..n without gaps."""
    return quality.id_density(inputs.members(spark, root), inputs.films(spark, root))


# DuckDB statements of what the jobs above return, over the input tables.
TOP_MOVIES_SQL = with_ctes(VALID_RATINGS) + """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank,
       CAST(item_id AS INTEGER) AS movieId, n_ratings, sum_rating,
       sum_rating / n_ratings AS avg_rating
FROM (SELECT item_id, count(*) AS n_ratings, CAST(sum(rating) AS BIGINT) AS sum_rating
      FROM valid_ratings GROUP BY item_id)
ORDER BY n_ratings DESC, item_id LIMIT 10"""

TOP_MOVIES_BY_GENRE_SQL = with_ctes(GENRES, TITLES, VALID_RATINGS) + """
SELECT genre, CAST(rank AS INTEGER) AS rank, movieId, n_ratings
FROM (SELECT genre, movieId, n_ratings,
             row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movieId) AS rank
      FROM (SELECT m.movieId, unnest(list_distinct(m.genre)) AS genre, c.n_ratings
            FROM movies m
            JOIN (SELECT item_id, count(*) AS n_ratings FROM valid_ratings GROUP BY item_id) c
              ON c.item_id = m.movieId))
WHERE rank <= 5"""

MOVIE_RATING_STATS_SQL = with_ctes(VALID_RATINGS) + """
SELECT CAST(item_id AS INTEGER) AS movieId, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, min(unix_s) AS first_s, max(unix_s) AS last_s
FROM valid_ratings GROUP BY item_id"""

DATASET_INFO_SQL = with_ctes(GENRES, TITLES, USERS) + """
SELECT (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM movies) AS n_items,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_rating_users,
       count(DISTINCT item_id) AS n_rating_items
FROM rating_rows"""

LATEST_RATINGS_SQL = with_ctes(VALID_RATINGS) + """
SELECT CAST(user_id AS INTEGER) AS userId, CAST(item_id AS INTEGER) AS movieId, rating, unix_s,
       line_no, n_rows
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                   ORDER BY unix_s DESC, line_no DESC) AS rn,
             count(*) OVER (PARTITION BY user_id, item_id) AS n_rows
      FROM valid_ratings)
WHERE rn = 1"""

ACTIVE_USERS_SQL = with_ctes(VALID_RATINGS) + """
SELECT CAST(user_id AS INTEGER) AS userId, count(DISTINCT item_id) AS n_films
FROM valid_ratings GROUP BY user_id HAVING count(DISTINCT item_id) >= 20"""

COMPLETE_USERS_SQL = with_ctes(USERS) + """
SELECT userId, age, gender, "function", number FROM users
WHERE age IS NOT NULL AND trim(gender) <> '' AND trim("function") <> '' AND trim(number) <> ''"""

DOMAIN_VIOLATIONS_SQL = with_ctes(USERS, OCCUPATIONS) + """
SELECT 'rating' AS source, line_no AS ref, 'rating' AS field, CAST(rating AS VARCHAR) AS value
FROM rating_rows WHERE rating NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'member', line_no, 'gender', gender FROM users
WHERE gender IS NULL OR gender NOT IN ('M', 'F')
UNION ALL
SELECT 'member', line_no, 'occupation', "function" FROM users
WHERE "function" IS NULL OR "function" NOT IN (SELECT name FROM occupations)"""

ID_DENSITY_SQL = with_ctes(GENRES, TITLES, USERS) + """
SELECT entity, min_id, max_id, n_ids, max_id - min_id + 1 - n_ids AS n_gaps,
       coalesce(min_id = 1 AND max_id - min_id + 1 - n_ids = 0, false) AS consecutive
FROM (SELECT 'user' AS entity, CAST(min(userId) AS BIGINT) AS min_id,
             CAST(max(userId) AS BIGINT) AS max_id, count(DISTINCT userId) AS n_ids FROM users
      UNION ALL
      SELECT 'item', min(movieId), max(movieId), count(DISTINCT movieId) FROM movies)"""

MEMBER_ACTIVITY_SQL = with_ctes(VALID_RATINGS) + """
SELECT CAST(user_id AS INTEGER) AS userId, count(*) AS n_ratings, count(DISTINCT item_id) AS n_films,
       avg(rating) AS avg_rating, min(unix_s) AS first_s, max(unix_s) AS last_s
FROM valid_ratings GROUP BY user_id"""

LATE_MESSAGES_SQL = with_ctes(MESSAGES) + """
SELECT msg_offset, movieId, userId, "timestamp", prior_max, prior_max - "timestamp" AS lag_ms
FROM (SELECT *, max("timestamp") OVER (ORDER BY msg_offset
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM valid WHERE "timestamp" IS NOT NULL)
WHERE prior_max - "timestamp" > 3600000"""

DROPPED_MESSAGES_SQL = with_ctes(MESSAGES) + """,
timed AS (
  SELECT v.msg_offset, v."timestamp", CAST(f.msg_ts AS DATE) AS batch_day
  FROM valid v JOIN feed_messages f ON f.msg_offset = v.msg_offset WHERE v."timestamp" IS NOT NULL
),
days AS (
  SELECT batch_day, max(newest) OVER (ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - 21600000 AS watermark_ms
  FROM (SELECT batch_day, max("timestamp") AS newest FROM timed GROUP BY batch_day)
)
SELECT t.msg_offset, t.batch_day, t."timestamp", d.watermark_ms
FROM timed t JOIN days d ON d.batch_day = t.batch_day
WHERE (t."timestamp" // 3600000 + 1) * 3600000 <= d.watermark_ms"""

AUDIENCE_SQL = with_ctes(GENRES, TITLES, USERS, DOCUMENTS) + """,
rated AS (SELECT * FROM docs WHERE rating BETWEEN 1 AND 5),
by_genre AS (SELECT unnest(list_distinct(genre)) AS genre, gender, "function", userId, rating FROM rated)
SELECT false AS by_genre, grouping(gender) = 0 AS by_gender, grouping("function") = 0 AS by_function,
       CAST(NULL AS VARCHAR) AS genre, gender, "function", count(*) AS n_ratings,
       count(DISTINCT userId) AS n_members, avg(rating) AS avg_rating
FROM rated GROUP BY CUBE (gender, "function")
UNION ALL
SELECT true, grouping(gender) = 0, grouping("function") = 0, genre, gender, "function", count(*),
       count(DISTINCT userId), avg(rating)
FROM by_genre
GROUP BY GROUPING SETS ((genre), (genre, gender), (genre, "function"), (genre, gender, "function"))"""

SIMILAR_FILMS_SQL = with_ctes(VALID_RATINGS) + """,
newest AS (
  SELECT CAST(user_id AS INTEGER) AS userId, CAST(item_id AS INTEGER) AS movieId, rating
  FROM valid_ratings QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY unix_s DESC, line_no DESC) = 1
),
lengths AS (SELECT movieId, sqrt(sum(rating * rating)) AS length FROM newest GROUP BY movieId),
compared AS (
  SELECT a.movieId, b.movieId AS similar_movieId, count(*) AS n_common, sum(a.rating * b.rating) AS product
  FROM newest a JOIN newest b ON a.userId = b.userId AND a.movieId <> b.movieId
  GROUP BY a.movieId, b.movieId HAVING count(*) >= 5
),
scored AS (
  SELECT c.movieId, c.similar_movieId, round(c.product / (l.length * r.length), 6) AS similarity, c.n_common
  FROM compared c JOIN lengths l ON l.movieId = c.movieId JOIN lengths r ON r.movieId = c.similar_movieId
)
SELECT movieId, CAST(row_number() OVER best AS INTEGER) AS rank, similar_movieId, similarity, n_common
FROM scored WINDOW best AS (PARTITION BY movieId ORDER BY similarity DESC, similar_movieId)
QUALIFY row_number() OVER best <= 10"""


RECONCILED_TABLES_SQL = with_ctes(GENRES, TITLES, USERS, MESSAGES) + """,
sides AS (
  SELECT 'movie' AS entity, movieId AS id, 'file' AS side,
         [movieId::VARCHAR, name, array_to_string(genre, '|'), release_date, url] AS v FROM movies
  UNION ALL SELECT 'movie', movieId, 'table',
         [movieId::VARCHAR, title, array_to_string(genre, '|'), release_date, url] FROM feed_movies
  UNION ALL SELECT 'user', userId, 'file', [userId::VARCHAR, age::VARCHAR, "function", gender, number] FROM users
  UNION ALL SELECT 'user', userId, 'table', [userId::VARCHAR, age::VARCHAR, "function", gender, zipCode] FROM feed_users
),
fields AS (
  SELECT 'movie' AS entity, unnest(['id', 'title', 'genre', 'release_date', 'url']) AS field, unnest(range(1, 6)) AS i
  UNION ALL SELECT 'user', unnest(['id', 'age', 'function', 'gender', 'zipCode']), unnest(range(1, 6))
),
pairs AS (
  SELECT entity, id, any_value(v) FILTER (side = 'file') AS f, any_value(v) FILTER (side = 'table') AS t
  FROM sides GROUP BY entity, id
)
SELECT entity, id, field, f[i] AS file_value, t[i] AS table_value
FROM pairs JOIN fields USING (entity)
WHERE f[i] IS DISTINCT FROM t[i] AND (field = 'id' OR (f IS NOT NULL AND t IS NOT NULL))"""
