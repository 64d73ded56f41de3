"""The rating file: (line_no, user_id, item_id, rating, unix_s) records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.time import seconds_to_ms


def usable(rating: str = "rating", *required: str) -> Column:
    """Filter condition: all ``required`` columns non-null and the rating between 1 and 5.

    A plain conjunction of null tests and comparisons, so Spark pushes it
    into the Parquet scan (row groups are skipped on their statistics).
    Rows where it is null are dropped by a filter like rows where it is false.
    """
    cond = F.col(rating).between(1, 5)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def valid_rating() -> Column:
    """Filter condition for a rating row with user, film, rating and time, rating 1-5."""
    return usable("rating", "user_id", "item_id", "unix_s")


def parse_ratings(rating_rows: DataFrame) -> DataFrame:
    """Every rating row typed: line_no, userId, movieId, rating, ts_ms, valid.

    Nothing is dropped or merged; ``valid`` flags rows with all four values
    present and a rating of 1-5.
    """
    return rating_rows.select(
        "line_no",
        F.col("user_id").try_cast("int").alias("userId"),
        F.col("item_id").try_cast("int").alias("movieId"),
        "rating",
        seconds_to_ms(F.col("unix_s")).alias("ts_ms"),
        F.coalesce(valid_rating(), F.lit(False)).alias("valid"))


def valid_ratings(rating_rows: DataFrame) -> DataFrame:
    """Rating rows with user, film, rating and time present and rating 1-5."""
    return rating_rows.where(valid_rating())
