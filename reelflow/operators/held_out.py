"""How many held-out films a member's recommendation list holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.ranking import number_rows


def popularity(rows: DataFrame) -> DataFrame:
    """movieId and place (from 1) by number of ``rows``, ties to the lower movieId.

    Films are numbered among those of the same count, and only the distinct
    counts are ordered as a whole.
    """
    films = rows.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_rows"))
    more = Window.orderBy(F.desc("n_rows")).rowsBetween(Window.unboundedPreceding, -1)
    above = (films.groupBy("n_rows").agg(F.count(F.lit(1)).alias("n_films"))
             .select("n_rows", F.coalesce(F.sum("n_films").over(more), F.lit(0)).alias("above")))
    return (number_rows(films, "movieId", by=["n_rows"], name="among").join(above, "n_rows")
            .select("movieId", (F.col("above") + F.col("among")).alias("place")))


def popular_hits(held: DataFrame, known: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """The pairs of ``held`` whose film is among the ``k`` most popular that the member does not know.

    A film at place p is on the list if fewer than k of the p - 1 films before
    it are unknown to the member, so no list has to be built.
    """
    pairs = held.select("userId", "movieId", F.lit(0).alias("known")).unionByName(
        known.select("userId", "movieId", F.lit(1).alias("known"))).join(places, "movieId")
    before = Window.partitionBy("userId").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (pairs.withColumn("known_before", F.sum("known").over(before))
            .where((F.col("known") == 0) & (F.col("place") - 1 - F.col("known_before") < k)).select("userId", "movieId"))


def hit_rates(held: DataFrame, model_hits: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """One row: members, held-out films, and precision and recall at ``k`` of both lists."""
    marked = held.withColumns({"model": F.lit(0), "popular": F.lit(0)})
    for name, hits in (("model", model_hits), ("popular", popular)):
        marked = marked.unionByName(hits.select("userId", "movieId", F.lit(int(name == "model")).alias("model"),
                                                F.lit(int(name == "popular")).alias("popular")))
    n_held = F.sum((F.col("model") + F.col("popular") == 0).cast("long"))
    members = marked.groupBy("userId").agg(n_held.alias("n_held"), F.sum("model").alias("model"),
                                           F.sum("popular").alias("popular"))
    return members.agg(
        F.count(F.lit(1)).alias("n_members"), F.coalesce(F.sum("n_held"), F.lit(0)).alias("n_held_out"),
        F.avg(F.col("model") / k).alias("precision"), F.avg(F.col("model") / F.col("n_held")).alias("recall"),
        F.avg(F.col("popular") / k).alias("popular_precision"),
        F.avg(F.col("popular") / F.col("n_held")).alias("popular_recall"))
