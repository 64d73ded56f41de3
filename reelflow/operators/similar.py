"""Films alike by the ratings of the members they share."""

from __future__ import annotations

from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.shared_keys import keyed_rows, shared_keys
from reelflow.session import materialize

#: Ratings of one block of films, about, and blocks that there are at least.
BLOCK_RATINGS, LEAST_BLOCKS = 1 << 21, 8

ALIKE = pa.schema([("movieId", pa.int32()), ("similar_movieId", pa.int32()), ("similarity", pa.float64()),
                   ("n_common", pa.int64())])


def rounded(values: np.ndarray) -> np.ndarray:
    """``values`` to 6 decimals, as Spark rounds them: halves of the number as it is written go up."""
    scaled = values * 1e6
    result = np.floor(scaled + 0.5) / 1e6
    half = np.abs(scaled - np.floor(scaled) - 0.5) < 1e-9
    written, place = np.unique(values[half], return_inverse=True)
    result[half] = np.array([float(Decimal(repr(x)).quantize(Decimal("0.000001"), ROUND_HALF_UP))
                             for x in written.tolist()], "float64")[place]
    return result


def _best(pairs: pa.Table, k: int) -> pa.Table:
    """The ``k`` most similar films of each film in ``pairs``."""
    film, other, similarity, _ = (column.to_numpy() for column in pairs.columns)
    order = np.lexsort((other, -similarity, film))
    film = film[order]
    return pairs.take(order[np.arange(len(film)) - np.searchsorted(film, film) < k])


def _alike(k: int, least_common: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """The ``k`` most similar films that each film of two blocks has in the other block."""
    def alike(blocks: tuple, films: pa.Table, others: pa.Table) -> pa.Table:
        ids, lengths = films["movieId"].to_numpy(), films["length"].to_numpy()
        other_ids, other_lengths = others["movieId"].to_numpy(), others["length"].to_numpy()
        found = [ALIKE.empty_table()]
        for start, common, products in shared_keys(keyed_rows(films, "members", "ratings"),
                                                   keyed_rows(others, "members", "ratings")):
            a, b = np.nonzero(common >= least_common)
            common, products, a = common[a, b], products[a, b], a + start
            different = ids[a] != other_ids[b]
            common, products, a, b = common[different], products[different], a[different], b[different]
            similarity = rounded(products / (lengths[a] * other_lengths[b]))
            found.append(_best(pa.table([ids[a], other_ids[b], similarity, common], schema=ALIKE), k))
            if blocks[0] != blocks[1]:
                found.append(_best(pa.table([other_ids[b], ids[a], similarity, common], schema=ALIKE), k))
        return _best(pa.concat_tables(found), k)
    return alike


def similar_films(ratings: DataFrame, k: int = 10, least_common: int = 5) -> DataFrame:
    """Each film's ``k`` most similar films by the cosine of their ratings.

    ``ratings`` has one row (userId, movieId, rating) per member and film. Only
    films with ``least_common`` raters in common are compared, so films of fewer
    raters are left out before. Every block of films meets every other one in a
    task of its own, which hands on ``k`` films for each film: no row is made
    for a pair of films that a member rated.
    """
    films = materialize(
        ratings.groupBy("movieId")
        .agg(F.sqrt(F.sum(F.col("rating").cast("long") * F.col("rating"))).alias("length"),
             F.collect_list(F.struct("userId", F.col("rating").cast("int").alias("rating"))).alias("raters"))
        .where(F.size("raters") >= least_common)
        .select("movieId", "length", F.col("raters.userId").alias("members"), F.col("raters.rating").alias("ratings")),
        "film_raters")
    blocks = (films.agg(F.sum(F.size("members"))).first()[0] or 0) // BLOCK_RATINGS + LEAST_BLOCKS
    placed = films.withColumn("own", F.pmod(F.hash("movieId"), F.lit(blocks)))
    first = placed.select("*", F.col("own").alias("a"), F.explode(F.sequence("own", F.lit(blocks - 1))).alias("b"))
    second = placed.select("*", F.explode(F.sequence(F.lit(0), "own")).alias("a"), F.col("own").alias("b"))
    pairs = (first.groupBy("a", "b").cogroup(second.groupBy("a", "b"))
             .applyInArrow(_alike(k, least_common), "movieId int, similar_movieId int, similarity double, n_common bigint"))
    order = Window.partitionBy("movieId").orderBy(F.desc("similarity"), "similar_movieId")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("movieId", "rank", "similar_movieId", "similarity", "n_common"))
