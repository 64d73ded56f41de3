"""Loaders of the parsed entities every job starts from.

Each takes the session and the root folder of the input tables and returns
a lazy DataFrame; nothing is computed until a job runs an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import joins, latest
from reelflow.sources import feed as feed_source
from reelflow.sources import lines
from reelflow.session import materialize
from reelflow.sources.tables import read_table


def genre_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "genre_lines", "line_no", "line")


def title_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_lines", "line_no", "line")


def member_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_lines", "line_no", "line")


def occupation_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "occupation_lines", "line_no", "line")


def rating_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rating_rows", "line_no", "user_id", "item_id", "rating", "unix_s")


def site_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_requests")


def feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed messages."""
    return read_table(spark, root, "feed_messages", "msg_offset", "msg_key", "msg_value")


def films(spark: SparkSession, root: str) -> DataFrame:
    """One parsed film per movieId (newest title line)."""
    return lines.parse_movies(genre_lines(spark, root), title_lines(spark, root))


def members(spark: SparkSession, root: str) -> DataFrame:
    """One parsed member per userId (newest member line)."""
    return lines.parse_users(member_lines(spark, root))


def occupations(spark: SparkSession, root: str) -> DataFrame:
    return lines.parse_occupations(occupation_lines(spark, root))


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The joined rating documents (ratings with known film and member)."""
    return joins.all_in_one(rating_rows(spark, root), films(spark, root), members(spark, root))


def valid_feed(spark: SparkSession, root: str) -> DataFrame:
    """Parsed feed messages with both ids present."""
    return feed_source.valid_messages(feed(spark, root))


def feed_movies(spark: SparkSession, root: str) -> DataFrame:
    """The movies table as the whole feed leaves it (newest complete film per id)."""
    return latest.movies_table(valid_feed(spark, root))


def stored_movies(spark: SparkSession, root: str) -> DataFrame:
    """The movies table written once for a job that reads it several times.

    Numbering the catalog reads it twice and counts it once; from a stored
    table those are column scans, not three parses of the feed.
    """
    return materialize(feed_movies(spark, root), "movies_table")


def stored_documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The joined documents (or some of their columns) written once for a job
    that reads them several times, so the rating join runs once."""
    docs = documents(spark, root)
    return materialize(docs.select(*columns) if columns else docs, "documents")


def feed_users(spark: SparkSession, root: str) -> DataFrame:
    """The users table as the whole feed leaves it (newest member per id)."""
    return latest.users_table(valid_feed(spark, root))


def feed_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The ratings table as the whole feed leaves it (newest rating per pair)."""
    return latest.ratings_table(valid_feed(spark, root))
