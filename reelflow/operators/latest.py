"""Last-write-wins tables: the newest row per key replaces older ones in full.

``latest_by`` is one partially aggregated group-by with ``max_by``: each map
task keeps only its newest row per key before the shuffle, so a hot key
costs one row per task, not one row per message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.operators.documents import complete_movie
from reelflow.functions.text import concat_key
from reelflow.functions.time import ms_to_text
from reelflow.sources.ratings import valid_ratings

MOVIES_COLUMNS = ["movieId", "title", "genre", "release_date", "url", "msg_offset"]
USERS_COLUMNS = ["userId", "age", "function", "gender", "zipCode", "msg_offset"]
RATINGS_COLUMNS = ["movieId", "userId", "rating", "rating_date", "id", "msg_offset"]


def latest_by(df: DataFrame, keys: Sequence[str], order: Column | str,
              columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``columns`` of the row with the greatest ``order``."""
    order_col = F.col(order) if isinstance(order, str) else order
    kept = [c for c in columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*kept), order_col).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in kept]))


def movies_table(valid: DataFrame) -> DataFrame:
    """Per movieId the newest complete film document (release date and url set).

    ``valid`` holds parsed valid messages (``reelflow.sources.feed``).
    """
    films = complete_movie(valid).withColumnRenamed("name", "title")
    return latest_by(films, ["movieId"], "msg_offset", MOVIES_COLUMNS)


def users_table(valid: DataFrame) -> DataFrame:
    """Per userId the member document of the newest valid message."""
    members = valid.withColumnRenamed("number", "zipCode")
    return latest_by(members, ["userId"], "msg_offset", USERS_COLUMNS)


def ratings_table(valid: DataFrame, key: str = "pair") -> DataFrame:
    """Per (movieId, userId) the rating of the newest valid message.

    The concatenated id is kept as a column; pairs sharing it stay separate.
    ``key="concat"`` keys the table on that id instead, as a search index
    keyed by it would: pairs whose ids collide ('1'+'11' and '11'+'1')
    overwrite each other, which ``rating_key_collisions`` reports.
    """
    ratings = (valid.withColumn("rating_date", ms_to_text(F.col("timestamp")))
               .withColumn("id", concat_key(F.col("movieId"), F.col("userId"))))
    if key == "concat":
        return latest_by(ratings, ["id"], "msg_offset", RATINGS_COLUMNS).select(*RATINGS_COLUMNS)
    return latest_by(ratings, ["movieId", "userId"], "msg_offset", RATINGS_COLUMNS)


def latest_ratings(rating_rows: DataFrame) -> DataFrame:
    """One valid rating per (user, film): the largest unix_s, ties to the highest line_no.

    Columns: userId, movieId, rating, unix_s, line_no, n_rows (valid rows of the pair).
    """
    valid = valid_ratings(rating_rows)
    newest = (valid.groupBy("user_id", "item_id")
              .agg(F.max_by(F.struct("rating", "unix_s", "line_no"),
                            F.struct("unix_s", "line_no")).alias("w"),
                   F.count(F.lit(1)).alias("n_rows")))
    return newest.select(F.col("user_id").cast("int").alias("userId"),
                         F.col("item_id").cast("int").alias("movieId"),
                         "w.rating", "w.unix_s", "w.line_no", "n_rows")
