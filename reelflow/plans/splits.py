"""Jobs that split the data for training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.defaults import ALL_BUT_N_CAP, FOLDS, TRAIN_SHARE
from reelflow.defaults import ALL_BUT_N_RANGES as ALL_BUT_N
from reelflow.operators import recommend, splits
from reelflow.operators.ranking import number_rows
from reelflow.plans import inputs
from reelflow.plans.sql_parts import DOCUMENTS, GENRES, TITLES, USERS, with_ctes
from reelflow.session import materialize, new_run_folder


def random_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 random split of the training rows: pos, part."""
    rows = recommend.training_rows(inputs.documents(spark, root))
    return splits.random_split(rows, (TRAIN_SHARE, 1 - TRAIN_SHARE), seed).select("pos", "part")


def hash_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Deterministic member-film-seed hash split of the documents."""
    docs = inputs.documents(spark, root).select("pos", "userId", "movieId")
    return splits.hash_split(docs, seed).select("pos", "userId", "movieId", "bucket", "part")


def kfold(spark: SparkSession, root: str, k: int = FOLDS) -> DataFrame:
    """Fold of every rating row by its position in the file."""
    return splits.kfold(inputs.rating_rows(spark, root).select("line_no"), k)


def all_but_n(spark: SparkSession, root: str, start: int = 1, stop: int = 10) -> DataFrame:
    """Per-member hold-out of ordinals start..stop in file order."""
    rows = inputs.rating_rows(spark, root).select("line_no", "user_id")
    return splits.all_but_n(rows, start, stop).select("line_no", "user_id", "ordinal", "role")


def all_but_n_capped(spark: SparkSession, root: str, start: int = 1, stop: int = 10,
                     cap: int = ALL_BUT_N_CAP) -> DataFrame:
    """The all-but-N hold-out with a global cap on test rows."""
    rows = inputs.rating_rows(spark, root).select("line_no", "user_id")
    return splits.all_but_n(rows, start, stop, cap).select("line_no", "user_id", "ordinal", "role")


def split_roles(rating_rows: DataFrame, k: int = FOLDS, cap: int = ALL_BUT_N_CAP) -> DataFrame:
    """Every rating row with its role in each split: u1..uk by file-position fold, ua and ub.

    Fold positions and per-member ordinals are computed and stored once.
    Columns: line_no, user_id, item_id, rating, unix_s, roles (split, role).
    """
    ordered = materialize(number_rows(splits.kfold(rating_rows, k), "line_no", by=["user_id"], name="ordinal"),
                          "split_ordinals")
    is_test = {f"u{f + 1}": F.col("fold") == f for f in range(k)}
    for name, (first, last) in ALL_BUT_N.items():
        held_out = F.col("ordinal").between(first, last)
        if cap > 0:
            held_out &= F.col("line_no") <= splits.last_line(ordered.where(held_out), cap)
        is_test[name] = held_out
    roles = F.array(*(F.struct(F.lit(name).alias("split"), F.when(test, "test").otherwise("base").alias("role"))
                      for name, test in is_test.items()))
    return ordered.select("line_no", "user_id", "item_id", "rating", "unix_s", roles.alias("roles"))


def write_splits(rows: DataFrame, path: str) -> None:
    """Write each (split, role) of ``split_roles`` as its own folder, sorted by user_id then item_id.

    Rows are range-partitioned once, before they are repeated for each split:
    the files of a folder, in name order, hold its rows in order.
    """
    (rows.repartitionByRange("user_id", "item_id", "line_no")
     .select(F.inline("roles"), "line_no", "user_id", "item_id", "rating", "unix_s")
     .sortWithinPartitions("split", "role", "user_id", "item_id", "line_no")
     .write.mode("overwrite").partitionBy("split", "role").parquet(path))


def make_splits(spark: SparkSession, root: str) -> DataFrame:
    """Write the five fold pairs and the ua/ub pairs of the rating file; return all rows."""
    path = new_run_folder(spark, "make_splits")
    write_splits(split_roles(inputs.rating_rows(spark, root)), path)
    stored = spark.read.parquet(path)
    return stored.select("split", "role", "line_no", "user_id", "item_id", "rating", "unix_s")


# DuckDB statements of what the jobs above return, over the input tables.
HASH_SPLIT_SQL = with_ctes(GENRES, TITLES, USERS, DOCUMENTS) + """
SELECT pos, userId, movieId, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS part
FROM (SELECT pos, userId, movieId,
             CAST(CAST(('0x' || substr(md5(CAST(userId AS VARCHAR) || ':' || CAST(movieId AS VARCHAR)
                  || ':42'), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket
      FROM docs)"""

KFOLD_SQL = """
SELECT line_no, CAST(floor(5 * (row_number() OVER (ORDER BY line_no) - 1)
                           / (SELECT count(*) FROM rating_rows)) AS INTEGER) AS fold
FROM rating_rows"""

_ORDINALS = """
ordinals AS (
  SELECT line_no, user_id, item_id, rating, unix_s,
         row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS ordinal
  FROM rating_rows
)"""

ALL_BUT_N_SQL = with_ctes(_ORDINALS) + """
SELECT line_no, user_id, ordinal,
       CASE WHEN ordinal BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS role
FROM ordinals"""

ALL_BUT_N_CAPPED_SQL = with_ctes(_ORDINALS) + """
SELECT line_no, user_id, ordinal,
       CASE WHEN q AND row_number() OVER (PARTITION BY q ORDER BY line_no) <= 100000
            THEN 'test' ELSE 'base' END AS role
FROM (SELECT *, ordinal BETWEEN 1 AND 10 AS q FROM ordinals)"""

SPLIT_ROWS_SQL = with_ctes(_ORDINALS) + """,
folded AS (
  SELECT *, CAST(floor(5 * (row_number() OVER (ORDER BY line_no) - 1)
                       / (SELECT count(*) FROM rating_rows)) AS INTEGER) AS fold,
         ordinal BETWEEN 1 AND 10 AS qa, ordinal BETWEEN 11 AND 20 AS qb
  FROM ordinals
),
capped AS (
  SELECT *, qa AND row_number() OVER (PARTITION BY qa ORDER BY line_no) <= 100000 AS ta,
            qb AND row_number() OVER (PARTITION BY qb ORDER BY line_no) <= 100000 AS tb
  FROM folded
)
SELECT 'u' || CAST(f + 1 AS VARCHAR) AS split, CASE WHEN fold = f THEN 'test' ELSE 'base' END AS role,
       line_no, user_id, item_id, rating, unix_s
FROM capped, range(5) AS t(f)
UNION ALL
SELECT 'ua', CASE WHEN ta THEN 'test' ELSE 'base' END, line_no, user_id, item_id, rating, unix_s
FROM capped
UNION ALL
SELECT 'ub', CASE WHEN tb THEN 'test' ELSE 'base' END, line_no, user_id, item_id, rating, unix_s
FROM capped"""
