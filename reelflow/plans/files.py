"""Jobs over the flat files: routing, parsing, joining and exporting documents.

Every function takes the session and the root folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import joins
from reelflow.operators.recommend import training_rows as typed_training_rows
from reelflow.plans import inputs
from reelflow.plans.sql_parts import DOCUMENTS, GENRES, OCCUPATIONS, TITLES, USERS, with_ctes
from reelflow.session import new_run_folder, run_concurrently
from reelflow.sources import documents as docio
from reelflow.sources import lines
from reelflow.sources.ratings import parse_ratings as typed_ratings
from reelflow.functions.time import release_date


def route_records(spark: SparkSession, root: str) -> DataFrame:
    """Classify every line of the genre, title and member files; quarantine invalid ones.

    The quarantine (file, line_no, line) is written under the run folder.
    """
    routed = lines.route_records(inputs.genre_lines(spark, root), inputs.title_lines(spark, root),
                                 inputs.member_lines(spark, root))
    quarantine = new_run_folder(spark, "route_records") + "/quarantine"
    lines.invalid_lines(routed).write.mode("overwrite").parquet(quarantine)
    return routed.select("file", "line_no", "kind", "n_fields")


def parse_genres(spark: SparkSession, root: str) -> DataFrame:
    """Positioned genre names with their ids."""
    return lines.parse_genres(inputs.genre_lines(spark, root))


def parse_occupations(spark: SparkSession, root: str) -> DataFrame:
    """The allowed occupation names in file order."""
    return inputs.occupations(spark, root)


def parse_movies(spark: SparkSession, root: str) -> DataFrame:
    """One film record per movieId."""
    return inputs.films(spark, root)


def parse_users(spark: SparkSession, root: str) -> DataFrame:
    """One member record per userId."""
    return inputs.members(spark, root)


def parse_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every rating row typed, with times in ms and a usable flag."""
    return typed_ratings(inputs.rating_rows(spark, root))


def genre_decode(spark: SparkSession, root: str) -> DataFrame:
    """Genre names of every valid title line."""
    return lines.genre_decode(inputs.genre_lines(spark, root), inputs.title_lines(spark, root))


def release_year(spark: SparkSession, root: str) -> DataFrame:
    """Each film's release date text parsed to a date and year."""
    films = inputs.films(spark, root)
    day = release_date(F.col("release_date"))
    return films.select("movieId", "release_date", day.alias("release"),
                        F.year(day).alias("release_year"))


def join_movies(spark: SparkSession, root: str) -> DataFrame:
    """Every rating row joined to its film."""
    return joins.join_movies(inputs.rating_rows(spark, root), inputs.films(spark, root))


def all_in_one(spark: SparkSession, root: str) -> DataFrame:
    """The joined rating documents."""
    return inputs.documents(spark, root)


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows lost by the film and member joins, with the reason."""
    return joins.orphan_ratings(inputs.rating_rows(spark, root), inputs.films(spark, root),
                                inputs.members(spark, root))


def extract_documents(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Parse, join and write one JSON document per rating; return the written documents.

    Lines the parsers reject (wrong field count, bad id) are quarantined next
    to the documents with file, line_no, text and reason; blank lines are
    skipped and nothing aborts the run.
    """
    out = path or new_run_folder(spark, "extract_documents")
    rejected = lines.rejected_lines(inputs.genre_lines(spark, root), inputs.title_lines(spark, root),
                                    inputs.member_lines(spark, root))
    run_concurrently(
        lambda: rejected.write.mode("overwrite").parquet(f"{out}/quarantine"),
        lambda: docio.write_documents(inputs.documents(spark, root), f"{out}/documents"))
    return docio.read_documents(spark, f"{out}/documents")


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents as JSON Lines, then read them back with the declared schema."""
    out = new_run_folder(spark, "read_documents")
    docio.write_documents(inputs.documents(spark, root), out)
    return docio.read_documents(spark, out)


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Write every document as one JSON line; return (pos, json) of the written lines."""
    out = new_run_folder(spark, "export_json")
    return docio.export_json(inputs.documents(spark, root), out)


def movies_missing_url(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose url is the empty string (null urls excluded)."""
    docs = inputs.documents(spark, root)
    return docs.where(F.col("url") == "").select("pos", "movieId", "name", "url")


def sample_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n documents with the lowest pos (a bounded top-n sort)."""
    docs = inputs.documents(spark, root)
    return docs.orderBy("pos").limit(n).select("pos", "movieId", "name", "userId", "rating",
                                               "timestamp")


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The documents cast to the recommender's typed training rows."""
    return typed_training_rows(inputs.documents(spark, root))


# DuckDB statements of what the jobs above return, over the input tables.

ROUTED_RECORDS_SQL = """
WITH lines AS (
  SELECT 'genre' AS file, line_no, line FROM genre_lines
  UNION ALL SELECT 'title', line_no, line FROM title_lines
  UNION ALL SELECT 'member', line_no, line FROM member_lines
), trimmed AS (
  SELECT file, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM lines
), counted AS (
  SELECT file, line_no,
         CAST(CASE WHEN t = '' THEN 0 ELSE len(string_split(t, '|')) END AS INTEGER) AS n_fields
  FROM trimmed
)
SELECT file, line_no,
       CASE WHEN n_fields = 0 THEN 'blank' WHEN n_fields = 24 THEN 'movie'
            WHEN n_fields = 2 THEN 'genre' WHEN n_fields = 5 THEN 'user' ELSE 'invalid' END AS kind,
       n_fields
FROM counted
"""

PARSED_GENRES_SQL = with_ctes(GENRES) + " SELECT position, name, id FROM genres"

PARSED_OCCUPATIONS_SQL = with_ctes(OCCUPATIONS) + " SELECT position, name FROM occupations"

PARSED_MOVIES_SQL = with_ctes(GENRES, TITLES) + """
SELECT movieId, line_no, name, release_date, url, genre FROM movies"""

PARSED_USERS_SQL = with_ctes(USERS) + """
SELECT userId, line_no, age, gender, "function", number FROM users"""

PARSED_RATINGS_SQL = """
SELECT line_no, CAST(user_id AS INTEGER) AS userId, CAST(item_id AS INTEGER) AS movieId, rating,
       unix_s * 1000 AS ts_ms,
       coalesce(user_id IS NOT NULL AND item_id IS NOT NULL AND unix_s IS NOT NULL
                AND rating BETWEEN 1 AND 5, false) AS valid
FROM rating_rows
"""

DECODED_GENRES_SQL = with_ctes(GENRES, TITLES) + """
SELECT line_no, movieId, array_to_string(genre, '|') AS genre_names,
       CAST(len(genre) AS INTEGER) AS n_genres
FROM titles"""

RELEASE_YEARS_SQL = with_ctes(GENRES, TITLES) + """
SELECT movieId, release_date, release, CAST(year(release) AS INTEGER) AS release_year
FROM (SELECT movieId, release_date,
             CASE WHEN regexp_full_match(release_date, '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
                  THEN CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE) END AS release
      FROM movies)"""

JOINED_MOVIES_SQL = with_ctes(GENRES, TITLES) + """
SELECT r.line_no AS pos, m.movieId, m.name, m.release_date, m.url, m.genre,
       CAST(r.user_id AS INTEGER) AS userId, r.rating, r.unix_s * 1000 AS "timestamp"
FROM rating_rows r JOIN movies m ON r.item_id = m.movieId"""

ALL_IN_ONE_SQL = with_ctes(GENRES, TITLES, USERS, DOCUMENTS) + " SELECT * FROM docs"

ORPHAN_RATINGS_SQL = with_ctes(GENRES, TITLES, USERS) + """
SELECT line_no, user_id, item_id,
       CASE WHEN has_film AND NOT has_user THEN 'no_user'
            WHEN NOT has_film AND has_user THEN 'no_movie' ELSE 'neither' END AS reason
FROM (SELECT r.line_no, r.user_id, r.item_id,
             r.item_id IN (SELECT movieId FROM movies) IS TRUE AS has_film,
             r.user_id IN (SELECT userId FROM users) IS TRUE AS has_user
      FROM rating_rows r)
WHERE NOT (has_film AND has_user)"""

MISSING_URL_SQL = with_ctes(GENRES, TITLES, USERS, DOCUMENTS) + """
SELECT pos, movieId, name, url FROM docs WHERE url = ''"""

FIRST_DOCUMENTS_SQL = with_ctes(GENRES, TITLES, USERS, DOCUMENTS) + """
SELECT pos, movieId, name, userId, rating, "timestamp" FROM docs ORDER BY pos LIMIT 5"""

TRAINING_ROWS_SQL = with_ctes(GENRES, TITLES, USERS, DOCUMENTS) + """
SELECT pos, age, name, "function", CAST(rating AS FLOAT) AS rating, gender, genre, movieId,
       release_date, "timestamp", url, number AS codeZip, userId
FROM docs"""
