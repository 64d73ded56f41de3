"""Jobs over the message feed: parsing, validation, documents, keyed tables,
contracts and the catalog built from the movies table.

Keyed tables here are computed in one batch pass (newest row per key); the
streaming ingest (``reelflow.streaming``) ends in the same tables however
the feed is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.time import rating_time, release_date, seconds_to_ms
from reelflow.operators import catalog, documents, latest, relevance, search, stats
from reelflow.plans import inputs
from reelflow.plans.sql_parts import MESSAGES, VALID_RATINGS, ms_text, with_ctes
from reelflow.session import materialize, new_run_folder
from reelflow.sources import feed as feed_source
from reelflow.sources.ratings import valid_ratings
from reelflow.sources.tables import read_if_written, read_table


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every feed message parsed into the twelve typed document fields."""
    return feed_source.parse_messages(inputs.feed(spark, root))


def valid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Parsed messages whose film and member ids are both present."""
    return inputs.valid_feed(spark, root)


def quarantine_messages(spark: SparkSession, root: str) -> DataFrame:
    """Unusable messages with raw text and reason, written as a table and returned."""
    path = new_run_folder(spark, "quarantine_messages")
    feed_source.quarantine_messages(inputs.feed(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def doc_movie(spark: SparkSession, root: str) -> DataFrame:
    """Film document of every valid message."""
    return documents.doc_movie(inputs.feed(spark, root))


def doc_user(spark: SparkSession, root: str) -> DataFrame:
    """Member document of every valid message."""
    return documents.doc_user(inputs.feed(spark, root))


def doc_rating(spark: SparkSession, root: str) -> DataFrame:
    """Rating document of every valid message."""
    return documents.doc_rating(inputs.feed(spark, root))


def doc_all_in_one(spark: SparkSession, root: str) -> DataFrame:
    """All-in-one document of every valid message."""
    return documents.doc_all_in_one(inputs.feed(spark, root))


def movies_clean(spark: SparkSession, root: str) -> DataFrame:
    """Film documents with both a release date and a URL."""
    return documents.movies_clean(inputs.feed(spark, root))


def rating_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Concatenated rating ids shared by several member-film pairs."""
    return documents.rating_key_collisions(inputs.feed(spark, root))


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages repeating an earlier message's exact text."""
    return stats.duplicate_messages(inputs.feed(spark, root))


def movies_table(spark: SparkSession, root: str) -> DataFrame:
    """The movies table: newest complete film document per movieId."""
    return inputs.feed_movies(spark, root)


def users_table(spark: SparkSession, root: str) -> DataFrame:
    """The users table: newest member document per userId."""
    return inputs.feed_users(spark, root)


def ratings_table(spark: SparkSession, root: str) -> DataFrame:
    """The ratings table: newest rating per (movieId, userId)."""
    return inputs.feed_ratings(spark, root)


def contract_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies table rows whose release date is a real 'dd-MMM-yyyy' date, typed.

    Rows that break the contract are written to a quarantine with the reason.
    """
    return apply_movies_contract(inputs.feed_movies(spark, root), new_run_folder(spark, "contract_movies"))


def apply_movies_contract(movies: DataFrame, path: str) -> DataFrame:
    """Typed rows of ``movies``; the others go to ``path/quarantine`` with all columns and a reason."""
    movies = materialize(movies.withColumn("_day", release_date(F.col("release_date"))), "contract_movies")
    (movies.where(F.col("_day").isNull()).drop("_day")
     .withColumn("reason", F.lit("release_date_not_a_date"))
     .write.mode("overwrite").parquet(f"{path}/quarantine"))
    return movies.where(F.col("_day").isNotNull()).select(
        "movieId", "title", "genre", F.col("_day").alias("release_date"), "url")


def contract_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings table rows typed by the contract: float rating, timestamp, int id.

    Rows without a rating time or whose concatenated id overflows a 32-bit
    integer are written to a quarantine with the reason.
    """
    return apply_ratings_contract(inputs.feed_ratings(spark, root), new_run_folder(spark, "contract_ratings"))


def apply_ratings_contract(ratings: DataFrame, path: str) -> DataFrame:
    """Typed rows of ``ratings``; the others go to ``path/quarantine`` with all columns and a reason."""
    ratings = materialize(ratings.withColumns({"_time": rating_time(F.col("rating_date")),
                                               "_id": F.col("id").try_cast("int")}), "contract_ratings")
    reason = (F.when(F.col("_time").isNull(), "no_rating_date")
              .when(F.col("_id").isNull(), "id_not_int32"))
    (ratings.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_time", "_id")
     .write.mode("overwrite").parquet(f"{path}/quarantine"))
    return ratings.where(F.col("_time").isNotNull() & F.col("_id").isNotNull()).select(
        "movieId", "userId", F.col("rating").cast("float").alias("rating"),
        F.col("_time").alias("rating_date"), F.col("_id").alias("id"))


MERGED_COLUMNS = ["movieId", "userId", "rating", "ts_ms", "source", "seq", "_stage"]


def file_ratings(rating_rows: DataFrame) -> DataFrame:
    """The file's valid ratings as merge rows (stage 0, seq = line_no)."""
    return valid_ratings(rating_rows).select(
        F.col("item_id").cast("int").alias("movieId"), F.col("user_id").cast("int").alias("userId"),
        F.col("rating").cast("double").alias("rating"), seconds_to_ms(F.col("unix_s")).alias("ts_ms"),
        F.lit("file").alias("source"), F.col("line_no").alias("seq"), F.lit(0).alias("_stage"))


def feed_ratings(valid: DataFrame) -> DataFrame:
    """Valid feed messages with a rating and a time as merge rows (stage 1, seq = offset)."""
    return (valid.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
            .select("movieId", "userId", "rating", F.col("timestamp").alias("ts_ms"),
                    F.lit("feed").alias("source"), F.col("msg_offset").alias("seq"),
                    F.lit(1).alias("_stage")))


def merged_ratings(rating_rows: DataFrame, valid: DataFrame) -> DataFrame:
    """The file's ratings with the feed's ratings merged in, newest arrival winning.

    File rows (valid, newest line per pair) come first, then feed messages
    in offset order; each replaces its pair's row. Columns: movieId, userId,
    rating, ts_ms, source, seq (and the ordering stage).
    """
    return merge_into(file_ratings(rating_rows), feed_ratings(valid))


def merge_into(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Newest row per (movieId, userId) of ``current`` and ``changes``.

    Rows carry ``_stage`` (0 = file, 1 = feed) and ``seq``; the greatest
    (_stage, seq) wins, so merging the same changes again changes nothing.
    """
    both = current.select(*MERGED_COLUMNS).unionByName(changes.select(*MERGED_COLUMNS))
    return latest.latest_by(both, ["movieId", "userId"], F.struct("_stage", "seq"), MERGED_COLUMNS)


def current_version(spark: SparkSession, path: str) -> int:
    """The newest version number stored under ``path`` (0 when none)."""
    versions = read_if_written(spark, path)
    if versions is None:
        return 0
    return versions.agg(F.max("version")).first()[0] or 0


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of a versioned table (partition-pruned read)."""
    return spark.read.parquet(path).where(F.col("version") == version).select(*MERGED_COLUMNS)


def merge_into_table(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into the newest version under ``path`` and store the next version.

    Readers take the newest version, so it replaces the old one; older
    versions stay readable. Changes that are all in the current version
    already, or older than its rows, write nothing.
    """
    version = current_version(spark, path)
    current = read_version(spark, path, version) if version else changes.limit(0)
    if version:
        held = current.select("movieId", "userId", F.struct("_stage", "seq").alias("held"))
        newer = (changes.join(held, ["movieId", "userId"], "left")
                 .where(F.col("held").isNull() | (F.struct("_stage", "seq") > F.col("held"))))
        if newer.isEmpty():
            return current
    merged = merge_into(current, changes)
    merged.write.mode("overwrite").parquet(f"{path}/version={version + 1}")
    return read_version(spark, path, version + 1)


def merge_feed_into_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed's ratings into the file's rating table and store the result.

    The file's table is stored as version 1, the merge as version 2 of the
    same table folder; the newest version replaces the old one for readers.
    """
    path = new_run_folder(spark, "merge_feed_into_ratings")
    merge_into_table(spark, path, file_ratings(inputs.rating_rows(spark, root)))
    stored = merge_into_table(spark, path, feed_ratings(inputs.valid_feed(spark, root)))
    return stored.select("movieId", "userId", "rating", "ts_ms", "source", "seq")


def catalog_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of films in the catalog (the movies table)."""
    return catalog.catalog_count(inputs.feed_movies(spark, root))


def catalog_pages(spark: SparkSession, root: str, size: int = catalog.DEFAULT_PAGE_SIZE
                  ) -> DataFrame:
    """Number of catalog pages for a page size."""
    return catalog.catalog_pages(inputs.feed_movies(spark, root), size)


def catalog_page(spark: SparkSession, root: str, page: int = 1,
                 size: int = catalog.DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of the catalog in movieId order."""
    return catalog.catalog_page(inputs.stored_movies(spark, root), page, size)


def catalog_all_pages(spark: SparkSession, root: str, size: int = catalog.DEFAULT_PAGE_SIZE
                      ) -> DataFrame:
    """Every film's page number, stored partitioned by page range."""
    path = new_run_folder(spark, "catalog_all_pages")
    stored = catalog.write_paged_catalog(inputs.stored_movies(spark, root), path, size)
    return stored.select("movieId", "rank", "page")


def title_cards(spark: SparkSession, root: str) -> DataFrame:
    """Catalog titles cut to the 20 characters of a film card."""
    return catalog.title_cards(inputs.feed_movies(spark, root))


def raters_per_movie(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Up to n distinct raters per film from the all-in-one rows."""
    return search.raters_per_movie(inputs.valid_feed(spark, root), n)


def lookup_terms(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten all-in-one documents per member lookup request."""
    docs = inputs.valid_feed(spark, root).select("msg_offset", "userId")
    return search.lookup_terms(inputs.site_requests(spark, root), docs)


def lookup_documents(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten documents per logged lookup, on any column of the movies, users or all-in-one table."""
    valid = materialize(inputs.valid_feed(spark, root), "lookup_feed")
    return search.lookup_documents(read_table(spark, root, "term_lookups"), {
        "movies": latest.movies_table(valid), "users": latest.users_table(valid),
        "all_in_one": documents.all_in_one_rows(valid)})


def title_search(spark: SparkSession, root: str) -> DataFrame:
    """First catalog film matching each one-token title request."""
    return search.title_search(inputs.site_requests(spark, root), inputs.feed_movies(spark, root))


def title_search_all(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog film holding all words of each title request."""
    return search.title_search_all(inputs.site_requests(spark, root),
                                   inputs.stored_movies(spark, root))


def search_by_relevance(spark: SparkSession, root: str, k: int = relevance.HITS) -> DataFrame:
    """The k most relevant catalog films for each title request."""
    return relevance.search_by_relevance(inputs.site_requests(spark, root), inputs.stored_movies(spark, root), k)


def search_despite_typos(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog film holding all words of each title request, typing errors forgiven."""
    return relevance.search_despite_typos(inputs.site_requests(spark, root), inputs.stored_movies(spark, root))


# DuckDB statements of what the jobs above return, over the input tables.
_FIELDS = 'age, "function", gender, genre, movieId, name, number, rating, release_date, "timestamp", url, userId'
_ALL_IN_ONE = (f'msg_offset, rating, {ms_text(chr(34) + "timestamp" + chr(34))} AS rating_date, movieId, userId, age, '
               '"function", gender, number AS zipCode, name AS title, genre, release_date, url')
_RATING_ID = "CAST(movieId AS VARCHAR) || CAST(userId AS VARCHAR)"

PARSED_MESSAGES_SQL = with_ctes(MESSAGES) + f" SELECT msg_offset, msg_key, {_FIELDS} FROM messages"

VALID_MESSAGES_SQL = with_ctes(MESSAGES) + f" SELECT msg_offset, msg_key, {_FIELDS} FROM valid"

QUARANTINED_MESSAGES_SQL = with_ctes(MESSAGES) + """
SELECT msg_offset, msg_value,
       CASE WHEN NOT is_object THEN 'not_object' WHEN movieId IS NULL THEN 'no_movie'
            ELSE 'no_user' END AS reason
FROM messages WHERE movieId IS NULL OR userId IS NULL"""

MOVIE_DOCUMENTS_SQL = with_ctes(MESSAGES) + """
SELECT msg_offset, movieId, name AS title, genre, release_date, url FROM valid"""

USER_DOCUMENTS_SQL = with_ctes(MESSAGES) + """
SELECT msg_offset, age, "function", gender, userId, number AS zipCode FROM valid"""

RATING_DOCUMENTS_SQL = with_ctes(MESSAGES) + f"""
SELECT msg_offset, rating, {ms_text('"timestamp"')} AS rating_date, movieId, userId,
       {_RATING_ID} AS id
FROM valid"""

ALL_IN_ONE_DOCUMENTS_SQL = with_ctes(MESSAGES) + f" SELECT {_ALL_IN_ONE} FROM valid"

CLEAN_MOVIES_SQL = with_ctes(MESSAGES) + """
SELECT msg_offset, movieId, name AS title, genre, release_date, url FROM valid
WHERE release_date <> '' AND url <> ''"""

RATING_KEY_COLLISIONS_SQL = with_ctes(MESSAGES) + f"""
SELECT id, count(DISTINCT (movieId, userId)) AS n_pairs, count(*) AS n_messages
FROM (SELECT {_RATING_ID} AS id, movieId, userId FROM valid)
GROUP BY id HAVING count(DISTINCT (movieId, userId)) >= 2"""

DUPLICATE_MESSAGES_SQL = """
SELECT msg_offset, first_offset, n_copies
FROM (SELECT msg_offset, min(msg_offset) OVER (PARTITION BY msg_value) AS first_offset,
             count(*) OVER (PARTITION BY msg_value) AS n_copies
      FROM feed_messages WHERE msg_value IS NOT NULL AND msg_value <> '')
WHERE msg_offset > first_offset"""

MOVIES_TABLE_SQL = with_ctes(MESSAGES) + """
SELECT movieId, title, genre, release_date, url, msg_offset FROM feed_movies"""

USERS_TABLE_SQL = with_ctes(MESSAGES) + """
SELECT userId, age, "function", gender, zipCode, msg_offset FROM feed_users"""

RATINGS_TABLE_SQL = with_ctes(MESSAGES) + f"""
SELECT movieId, userId, rating, {ms_text('"timestamp"')} AS rating_date, {_RATING_ID} AS id,
       msg_offset
FROM (SELECT *, row_number() OVER (PARTITION BY movieId, userId ORDER BY msg_offset DESC) AS rn
      FROM valid)
WHERE rn = 1"""

CONTRACT_MOVIES_SQL = with_ctes(MESSAGES) + """
SELECT movieId, title, genre, release_date, url
FROM (SELECT movieId, title, genre, url,
             CASE WHEN regexp_full_match(release_date, '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
                  THEN CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE) END AS release_date
      FROM feed_movies)
WHERE release_date IS NOT NULL"""

CONTRACT_RATINGS_SQL = with_ctes(MESSAGES) + f"""
SELECT movieId, userId, CAST(rating AS FLOAT) AS rating,
       CAST(strptime(rating_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS rating_date,
       CAST(id AS INTEGER) AS id
FROM (SELECT movieId, userId, rating, {ms_text('"timestamp"')} AS rating_date, {_RATING_ID} AS id
      FROM (SELECT *, row_number() OVER (PARTITION BY movieId, userId ORDER BY msg_offset DESC) AS rn
            FROM valid) WHERE rn = 1)
WHERE rating_date IS NOT NULL AND TRY_CAST(id AS INTEGER) IS NOT NULL"""

MERGED_RATINGS_SQL = with_ctes(MESSAGES, VALID_RATINGS) + """
SELECT movieId, userId, rating, ts_ms, source, seq
FROM (SELECT *, row_number() OVER (PARTITION BY movieId, userId ORDER BY stage DESC, seq DESC) AS rn
      FROM (SELECT CAST(item_id AS INTEGER) AS movieId, CAST(user_id AS INTEGER) AS userId,
                   CAST(rating AS DOUBLE) AS rating, unix_s * 1000 AS ts_ms, 'file' AS source,
                   line_no AS seq, 0 AS stage
            FROM valid_ratings
            UNION ALL
            SELECT movieId, userId, rating, "timestamp", 'feed', msg_offset, 1
            FROM valid WHERE rating IS NOT NULL AND "timestamp" IS NOT NULL))
WHERE rn = 1"""

CATALOG_COUNT_SQL = with_ctes(MESSAGES) + " SELECT count(*) AS n_films FROM feed_movies"

CATALOG_PAGES_SQL = with_ctes(MESSAGES) + """
SELECT CAST(30 AS INTEGER) AS size, count(*) AS n_films, CAST(ceil(count(*) / 30) AS BIGINT) AS n_pages
FROM feed_movies"""

CATALOG_FIRST_PAGE_SQL = with_ctes(MESSAGES) + """
SELECT rank, movieId, title, genre, release_date, url
FROM (SELECT *, row_number() OVER (ORDER BY movieId) AS rank FROM feed_movies)
WHERE rank BETWEEN 1 AND 30"""

CATALOG_PAGE_NUMBERS_SQL = with_ctes(MESSAGES) + """
SELECT movieId, rank, CAST((rank - 1) // 30 + 1 AS BIGINT) AS page
FROM (SELECT movieId, row_number() OVER (ORDER BY movieId) AS rank FROM feed_movies)"""

TITLE_CARDS_SQL = with_ctes(MESSAGES) + """
SELECT movieId, title, substring(title, 1, 20) AS card_title FROM feed_movies"""

_TOKENS = "list_filter(regexp_split_to_array(lower(coalesce({0}, '')), '[^\\p{{L}}\\p{{Nd}}]+'), lambda t: t <> '')"

TITLE_SEARCH_SQL = with_ctes(MESSAGES) + f""",
film_tokens AS (
  SELECT movieId, len(toks) AS n_tok, unnest(list_distinct(toks)) AS token
  FROM (SELECT movieId, {_TOKENS.format('title')} AS toks FROM feed_movies)
),
reqs AS (
  SELECT request_id, {_TOKENS.format('title')} AS rt FROM site_requests WHERE route = '/movie/'
),
hits AS (
  SELECT r.request_id, f.movieId, f.n_tok
  FROM reqs r JOIN film_tokens f ON len(r.rt) = 1 AND f.token = r.rt[1]
)
SELECT r.request_id, count(h.movieId) AS n_hits, count(h.movieId) > 0 AS found,
       arg_min(h.movieId, (h.n_tok, h.movieId)) AS movieId
FROM reqs r LEFT JOIN hits h ON r.request_id = h.request_id
GROUP BY r.request_id"""

TITLE_SEARCH_ALL_SQL = with_ctes(MESSAGES) + f""",
films AS (
  SELECT movieId, {_TOKENS.format('title')} AS toks FROM feed_movies
),
reqs AS (
  SELECT request_id, list_distinct({_TOKENS.format('title')}) AS rt
  FROM site_requests WHERE route = '/movie/'
)
SELECT r.request_id, f.movieId, CAST(len(f.toks) AS INTEGER) AS n_title_tokens
FROM reqs r JOIN films f ON len(r.rt) > 0 AND list_has_all(f.toks, r.rt)"""


RELEVANT_TITLES_SQL = with_ctes(MESSAGES) + f""",
titles AS (
  SELECT movieId, toks, len(toks) AS length
  FROM (SELECT movieId, {_TOKENS.format('title')} AS toks FROM feed_movies) WHERE len(toks) > 0
),
overall AS (SELECT count(*) AS n_films, avg(length) AS mean_length FROM titles),
postings AS (
  SELECT word, movieId, length, count(*) AS f
  FROM (SELECT movieId, length, unnest(toks) AS word FROM titles) GROUP BY ALL
),
rarity AS (
  SELECT word, ln(1 + (any_value(n_films) - count(*) + 0.5) / (count(*) + 0.5)) AS w
  FROM postings, overall GROUP BY word
),
asked AS (
  SELECT request_id, unnest(list_distinct({_TOKENS.format('title')})) AS word
  FROM site_requests WHERE route = '/movie/'
),
hits AS (
  SELECT request_id, movieId,
         round(sum(w * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
  FROM asked JOIN rarity USING (word) JOIN postings USING (word), overall GROUP BY request_id, movieId
)
SELECT request_id, CAST(row_number() OVER best AS INTEGER) AS rank, movieId, score,
       count(*) OVER (PARTITION BY request_id) AS n_hits
FROM hits WINDOW best AS (PARTITION BY request_id ORDER BY score DESC, movieId)
QUALIFY row_number() OVER best <= 10"""
