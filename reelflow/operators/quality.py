"""Data-quality rules stated by the data set: activity, completeness,
value domains and id density."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.defaults import MIN_FILMS_PER_MEMBER
from reelflow.functions.text import trim_ws
from reelflow.sources.ratings import valid_ratings


def active_users(rating_rows: DataFrame, min_films: int = MIN_FILMS_PER_MEMBER) -> DataFrame:
    """Members who rated at least ``min_films`` distinct films (valid rows).

    Distinct (member, film) pairs first, then a count per member: two
    partial aggregations, no distinct set per member in memory.
    """
    pairs = valid_ratings(rating_rows).select("user_id", "item_id").distinct()
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_films"))
    return (per_user.where(F.col("n_films") >= min_films)
            .select(F.col("user_id").cast("int").alias("userId"), "n_films"))


def _filled(name: str):
    return F.col(name).isNotNull() & (trim_ws(F.col(name)) != "")


def complete_users(users: DataFrame) -> DataFrame:
    """Members with an age and non-empty gender, occupation and zip."""
    done = F.col("age").isNotNull() & _filled("gender") & _filled("function") & _filled("number")
    return users.where(done).select("userId", "age", "gender", "function", "number")


def domain_violations(rating_rows: DataFrame, users: DataFrame, occupations: DataFrame
                      ) -> DataFrame:
    """Every value outside its documented domain.

    Ratings outside 1-5 (nulls not reported); member gender other than 'M'
    or 'F' and occupation not in the occupation file (case-sensitive); empty
    and null count for members. Columns: source, ref, field, value.
    """
    bad_ratings = (rating_rows.where(~F.col("rating").between(1, 5))
                   .select(F.lit("rating").alias("source"), F.col("line_no").alias("ref"),
                           F.lit("rating").alias("field"),
                           F.col("rating").cast("string").alias("value")))
    members = users.select("line_no", "gender", "function")
    bad_gender = (members.where(~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False)))
                  .select(F.lit("member").alias("source"), F.col("line_no").alias("ref"),
                          F.lit("gender").alias("field"), F.col("gender").alias("value")))
    allowed = occupations.select(F.col("name").alias("function")).distinct()
    bad_job = (members.join(allowed, "function", "left_anti")
               .select(F.lit("member").alias("source"), F.col("line_no").alias("ref"),
                       F.lit("occupation").alias("field"), F.col("function").alias("value")))
    return bad_ratings.unionByName(bad_gender).unionByName(bad_job)


def id_density(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per entity ('user', 'item'): min, max, distinct ids, gaps and whether 1..n."""
    def one(df: DataFrame, entity: str, col: str) -> DataFrame:
        s = df.agg(F.min(col).cast("bigint").alias("min_id"), F.max(col).cast("bigint").alias("max_id"),
                   F.countDistinct(col).alias("n_ids"))
        gaps = F.col("max_id") - F.col("min_id") + 1 - F.col("n_ids")
        return s.select(F.lit(entity).alias("entity"), "min_id", "max_id", "n_ids",
                        gaps.alias("n_gaps"),
                        F.coalesce((F.col("min_id") == 1) & (gaps == 0), F.lit(False))
                        .alias("consecutive"))
    return one(users, "user", "userId").unionByName(one(movies, "item", "movieId"))


def differences(entity: str, key: str, file: DataFrame, table: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row for each of ``fields`` in which the records of ``file`` and ``table`` with the same ``key`` differ.

    A record found on one side only gives one row for the field 'id'. Null
    equals only null. Columns: entity, id, field, file_value, table_value.
    """
    side = lambda df, name: df.select(key, F.struct(F.col(key).cast("string").alias("id"), *(
        F.col(field).cast("string").alias(field) for field in fields)).alias(name))
    both = side(file, "file").join(side(table, "table"), key, "full")
    alone = F.col("file").isNull() | F.col("table").isNull()
    values = F.array(*(F.struct(F.lit(field).alias("field"), F.col(f"file.{field}").alias("file_value"),
                                F.col(f"table.{field}").alias("table_value")) for field in ("id", *fields)))
    return (both.select(F.col(key).alias("id"), alone.alias("alone"), F.inline(values))
            .where(~F.col("file_value").eqNullSafe(F.col("table_value")) & (~F.col("alone") | (F.col("field") == "id")))
            .select(F.lit(entity).alias("entity"), "id", "field", "file_value", "table_value"))
