"""Joins of rating records with film and member records.

Ratings are the fact table (the largest input); films and members are
dimensions, one row per id after parsing. The joins are plain inner
equi-joins on the ids: Spark broadcasts a dimension when its measured size
(known at run time under adaptive execution, after its de-duplicating
aggregation) is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and
otherwise sort-merge joins, splitting the partition of a hot film or member
into several tasks (adaptive skew join). No broadcast is forced, so a
dimension that outgrows memory falls back to the shuffle plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.time import seconds_to_ms
from reelflow.schemas import DOCUMENT_FIELDS


def _ratings(rating_rows: DataFrame) -> DataFrame:
    return rating_rows.select(
        F.col("line_no").alias("pos"),
        F.col("item_id").try_cast("int").alias("movieId"),
        F.col("user_id").try_cast("int").alias("userId"),
        "rating", seconds_to_ms(F.col("unix_s")).alias("timestamp"))


def join_movies(rating_rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with a known film, with the film's fields.

    Columns: pos, movieId, name, release_date, url, genre, userId, rating,
    timestamp (ms).
    """
    films = movies.select("movieId", "name", "release_date", "url", "genre")
    joined = _ratings(rating_rows).where(F.col("movieId").isNotNull()).join(films, "movieId", "inner")
    return joined.select("pos", "movieId", "name", "release_date", "url", "genre",
                         "userId", "rating", "timestamp")


def all_in_one(rating_rows: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """The joined rating documents: ratings inner-joined to films and members."""
    members = users.select("userId", "age", "gender", "function", "number")
    with_films = join_movies(rating_rows.where(F.col("user_id").isNotNull()), movies)
    return with_films.join(members, "userId", "inner").select(*DOCUMENT_FIELDS)


def orphan_ratings(rating_rows: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Rating rows the joins lose, with reason 'no_movie', 'no_user' or 'neither'."""
    films = movies.select(F.col("movieId").cast("bigint").alias("item_id"), F.lit(True).alias("_film"))
    members = users.select(F.col("userId").cast("bigint").alias("user_id"), F.lit(True).alias("_member"))
    flagged = (rating_rows.select("line_no", "user_id", "item_id")
               .join(films, "item_id", "left").join(members, "user_id", "left"))
    has_film = F.coalesce(F.col("_film"), F.lit(False))
    has_member = F.coalesce(F.col("_member"), F.lit(False))
    reason = (F.when(has_film & ~has_member, "no_user")
              .when(~has_film & has_member, "no_movie")
              .otherwise("neither"))
    return (flagged.where(~(has_film & has_member))
            .select("line_no", "user_id", "item_id", reason.alias("reason")))
