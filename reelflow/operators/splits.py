"""Train/test splits: seeded random, hashed, k-fold by file position and
all-but-N per member.

Positions and per-member ordinals come from ``number_rows``, which never
gathers all rows (or all rows of a hot member) into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.operators.ranking import number_rows
from reelflow.session import materialize

_UNIT = float(1 << 53)


def uniform(seed: int, *cols: str) -> Column:
    """A pseudo-random number in [0, 1) from a hash of ``cols`` and ``seed``.

    It depends only on the row's values, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)) / F.lit(_UNIT)


def random_split(rows: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str = "pos"
                 ) -> DataFrame:
    """Add ``part``: 'train' with probability weights[0], else 'test'.

    Each row is drawn independently from a hash of its unique ``key`` and the
    seed, so the same seed and input give the same assignment.
    """
    share = weights[0] / float(sum(weights))
    return rows.withColumn("part", F.when(uniform(seed, key) < share, "train").otherwise("test"))


def hash_bucket(user: Column, movie: Column, seed: int, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('user:movie:seed') as an unsigned number, mod ``buckets``."""
    text = F.concat_ws(":", user.cast("string"), movie.cast("string"), F.lit(str(seed)))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def hash_split(documents: DataFrame, seed: int = 42, train_share: int = 80) -> DataFrame:
    """Add bucket and part ('train' when bucket < train_share) from member, film, seed.

    All documents of one pair fall on the same side.
    """
    bucket = hash_bucket(F.col("userId"), F.col("movieId"), seed)
    return (documents.withColumn("bucket", bucket)
            .withColumn("part", F.when(F.col("bucket") < train_share, "train").otherwise("test")))


def kfold(rating_rows: DataFrame, k: int = 5) -> DataFrame:
    """Add ``fold`` = floor(k * r / n), r the 0-based rank by line_no, n the row count.

    Folds are contiguous runs of the file whose sizes differ by at most one.
    """
    n = rating_rows.agg(F.count(F.lit(1))).scalar()
    ranked = number_rows(rating_rows, "line_no", name="_r", start=0)
    return ranked.withColumn("fold", F.floor(F.col("_r") * F.lit(k) / n).cast("int")).drop("_r")


def all_but_n(rating_rows: DataFrame, start: int = 1, stop: int = 10, cap: int = 0) -> DataFrame:
    """Add ``ordinal`` (per member, in line_no order) and ``role``.

    role is 'test' when start <= ordinal <= stop, else 'base'. Rows with a
    null user_id form one member. With ``cap`` > 0, only the first ``cap``
    qualifying rows by line_no are 'test'.
    """
    ordered = number_rows(rating_rows, "line_no", by=["user_id"], name="ordinal")
    is_test = F.col("ordinal").between(start, stop)
    if cap > 0:
        ordered = materialize(ordered, "member_ordinals")
        is_test &= F.col("line_no") <= last_line(ordered.where(is_test), cap)
    return ordered.withColumn("role", F.when(is_test, "test").otherwise("base"))


def last_line(rows: DataFrame, cap: int) -> Column:
    """The line_no of the last of the first ``cap`` rows, as a scalar subquery.

    Each task keeps its first ``cap`` line numbers, so no row is joined back.
    """
    return rows.select("line_no").orderBy("line_no").limit(cap).agg(F.max("line_no")).scalar()
