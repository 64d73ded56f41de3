"""Readers of the raw text files into the tables the jobs take.

The genre, occupation, title and member files become (line_no, line) rows
and the tab-separated rating file becomes (line_no, user_id, item_id,
rating, unix_s) rows. File order matters (later lines are newer; splits
follow file position), so ``line_no`` increases along the file. It comes
from ``monotonically_increasing_id``, which increases with the partition
index and the row within a partition - file order for the splits of one
file - and needs no extra pass; it is unique but not dense, which is all the
jobs need (they number rows themselves). Give each table as one file when
order across files matters: Spark packs several files into partitions by
size, not by name. Values that do not parse become null rather than failing
the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATING_FILE_SCHEMA = "user_id bigint, item_id bigint, rating int, unix_s bigint"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as (line_no, line), line_no increasing in file order."""
    text = spark.read.text(path)
    return text.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def read_rating_file(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated rating file as typed rows; unparsable fields become null."""
    rows = (spark.read.option("sep", "\t").option("mode", "PERMISSIVE")
            .schema(RATING_FILE_SCHEMA).csv(path))
    return rows.select(F.monotonically_increasing_id().alias("line_no"), "user_id", "item_id",
                       "rating", "unix_s")
