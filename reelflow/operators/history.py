"""Versions of documents, and sittings of members, found in the order of the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.ranking import last_known, number_rows

GAP_MS = 30 * 60 * 1000

# Rating times that are looked at together, per member.
SITTING_BLOCK_MS = 24 * 3600 * 1000


def with_version_start(rows: DataFrame, key: str, fields: list[str], counts: Column) -> DataFrame:
    """Add ``from_offset``: where the version of ``key`` valid at each row begins, null before the first.

    A version begins at a row that ``counts`` and whose ``fields`` differ from
    those of the row before it that counts.
    """
    state = F.when(counts, F.struct(*fields))
    rows = last_known(rows, [key], "msg_offset", state, "_earlier", before=True)
    begins = F.when(counts & ~state.eqNullSafe(F.col("_earlier")), F.col("msg_offset"))
    return last_known(rows, [key], "msg_offset", begins, "from_offset").drop("_earlier")


def versions(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per version of ``key`` in ``rows``, which have from_offset.

    Columns: the key, version (from 1), the fields, from_offset, to_offset
    (null for the last), n_messages, avg_rating.
    """
    spans = (rows.where(F.col("from_offset").isNotNull()).groupBy(key, "from_offset")
             .agg(F.min_by(F.struct(*fields), "msg_offset").alias("state"), F.count(F.lit(1)).alias("n_messages"),
                  F.avg("rating").alias("avg_rating")))
    numbered = number_rows(spans, "from_offset", by=[key], name="version")
    following = numbered.select(key, (F.col("version") - 1).alias("version"), F.col("from_offset").alias("to_offset"))
    return numbered.join(following, [key, "version"], "left").select(
        key, "version", "state.*", "from_offset", "to_offset", "n_messages", "avg_rating")


def sittings(points: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Each member's ratings in sittings: neighbours in time no more than ``gap_ms`` apart.

    ``points`` has userId, movieId, timestamp and n_messages. Columns: userId,
    start_ms, end_ms, n_messages, n_films.
    """
    times = points.groupBy("userId", "timestamp").agg(F.sum("n_messages").alias("n"))
    times = last_known(times, ["userId"], "timestamp", F.col("timestamp"), "_earlier", before=True, block=SITTING_BLOCK_MS)
    apart = F.coalesce(F.try_subtract(F.col("timestamp"), F.col("_earlier")) > gap_ms, F.lit(True))
    times = last_known(times, ["userId"], "timestamp", F.when(apart, F.col("timestamp")), "start_ms", block=SITTING_BLOCK_MS)
    films = (points.join(times.select("userId", "timestamp", "start_ms"), ["userId", "timestamp"])
             .groupBy("userId", "start_ms", "movieId")
             .agg(F.max("timestamp").alias("end_ms"), F.sum("n_messages").alias("n_messages")))
    return films.groupBy("userId", "start_ms").agg(
        F.max("end_ms").alias("end_ms"), F.sum("n_messages").alias("n_messages"), F.count(F.lit(1)).alias("n_films"))
