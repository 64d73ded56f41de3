"""Projections of valid feed messages onto the film, member, rating and
all-in-one documents, and the checks made on them.

All are narrow transformations (no shuffle) except ``rating_key_collisions``.
Each message is parsed once, whatever fields a projection and its filters use
(see ``reelflow.sources.feed``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import concat_key
from reelflow.functions.time import ms_to_text
from reelflow.schemas import ALL_IN_ONE_FIELDS
from reelflow.sources.feed import valid_messages

MOVIE_DOC = ["msg_offset", "movieId", "title", "genre", "release_date", "url"]
USER_DOC = ["msg_offset", "age", "function", "gender", "userId", "zipCode"]
RATING_DOC = ["msg_offset", "rating", "rating_date", "movieId", "userId", "id"]


def _rename(df: DataFrame) -> DataFrame:
    return (df.withColumnRenamed("name", "title").withColumnRenamed("number", "zipCode")
            .withColumn("rating_date", ms_to_text(F.col("timestamp")))
            .withColumn("id", concat_key(F.col("movieId"), F.col("userId"))))


def doc_movie(feed: DataFrame) -> DataFrame:
    """Film document of every valid message: movieId, title, genre, dates, url."""
    return _rename(valid_messages(feed)).select(*MOVIE_DOC)


def doc_user(feed: DataFrame) -> DataFrame:
    """Member document of every valid message: age, function, gender, userId, zip."""
    return _rename(valid_messages(feed)).select(*USER_DOC)


def doc_rating(feed: DataFrame) -> DataFrame:
    """Rating document: rating, UTC rating_date text and the concatenated id."""
    return _rename(valid_messages(feed)).select(*RATING_DOC)


def doc_all_in_one(feed: DataFrame) -> DataFrame:
    """The all-in-one document of every valid message, repeats kept."""
    return all_in_one_rows(valid_messages(feed))


def all_in_one_rows(valid: DataFrame, *more: str) -> DataFrame:
    """All-in-one columns, and ``more``, from already parsed, valid messages."""
    return _rename(valid).select(*ALL_IN_ONE_FIELDS, *more)


def complete_movie(df: DataFrame) -> DataFrame:
    """Rows whose release_date and url are both present and non-empty."""
    return df.where((F.col("release_date") != "") & (F.col("url") != ""))


def movies_clean(feed: DataFrame) -> DataFrame:
    """Film documents that carry both a release date and a URL."""
    return complete_movie(doc_movie(feed))


def rating_key_collisions(feed: DataFrame) -> DataFrame:
    """Concatenated rating ids shared by two or more distinct (movieId, userId) pairs.

    Columns: id, n_pairs, n_messages. Pairs are counted once per id by
    grouping on (id, movieId, userId) first, so the second aggregation runs
    over distinct pairs only.
    """
    pairs = (doc_rating(feed).groupBy("id", "movieId", "userId")
             .agg(F.count(F.lit(1)).alias("n")))
    per_id = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n_pairs"),
                                     F.sum("n").alias("n_messages"))
    return per_id.where(F.col("n_pairs") >= 2)
