"""Explicit-feedback matrix factorisation with Spark ML's ALS.

Training rows are (userId, movieId, rating as float). The model is fitted by
alternating least squares (rank 20, 5 iterations, regularisation 0.1 by
default); predictions for a member or film unseen in training are dropped
("drop" cold-start strategy). Evaluation, baselines and recommendations are
DataFrame jobs. Members and films are scored in blocks, whose best films are
then compared; no row is made for every pair.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.defaults import ALS_MAX_ITER as MAX_ITER
from reelflow.defaults import ALS_BLOCKS
from reelflow.defaults import ALS_RANK as RANK
from reelflow.defaults import ALS_REG_PARAM as REG_PARAM
from reelflow.defaults import TRAIN_SHARE
from reelflow.operators.splits import hash_split, random_split

# Films and members that are scored in one task, about, and scores that it holds at once.
BLOCK_FILMS, GROUP_MEMBERS, SCORES = 1 << 17, 1 << 14, 1 << 23

# Strips of films for each film wanted, whose best scores bound those of the films wanted.
STRIPS = 16

UNSEEN = pa.schema([("userId", pa.int32()), ("movieId", pa.int32()), ("score", pa.float32())])


@dataclass(frozen=True)
class AlsParams:
    """Model parameters; the defaults are the recommender's published settings.

    With ``interest``, the model learns which films members rated and not how
    highly: a rated film counts 1 + interest times as much as one not rated.
    """

    rank: int = RANK
    max_iter: int = MAX_ITER
    reg_param: float = REG_PARAM
    seed: int = 42
    user_blocks: int = ALS_BLOCKS
    item_blocks: int = ALS_BLOCKS
    interest: float | None = None


def training_rows(documents: DataFrame) -> DataFrame:
    """Typed training rows of the joined documents; uncastable values become null.

    Columns: pos, age, name, function, rating (float), gender, genre, movieId,
    release_date, timestamp, url, codeZip, userId.
    """
    return documents.select(
        "pos", F.col("age").try_cast("int").alias("age"), "name", "function",
        F.col("rating").try_cast("float").alias("rating"), "gender", "genre",
        F.col("movieId").try_cast("int").alias("movieId"), "release_date",
        F.col("timestamp").try_cast("bigint").alias("timestamp"), "url",
        F.col("number").alias("codeZip"), F.col("userId").try_cast("int").alias("userId"))


def rated(documents: DataFrame) -> DataFrame:
    """(pos, userId, movieId, rating float) of documents with a rating."""
    return (documents.where(F.col("rating").isNotNull())
            .select("pos", F.col("userId").cast("int").alias("userId"),
                    F.col("movieId").cast("int").alias("movieId"),
                    F.col("rating").cast("float").alias("rating")))


def hashed_train_test(documents: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of the rated documents, split by ``hash_split``."""
    split = hash_split(rated(documents), seed=seed)
    return (split.where(F.col("part") == "train").drop("bucket", "part"),
            split.where(F.col("part") == "test").drop("bucket", "part"))


def random_train_test(documents: DataFrame, seed: int = 42, train: float = TRAIN_SHARE
                      ) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of the rated documents, split at random (seeded)."""
    split = random_split(rated(documents), (train, 1.0 - train), seed=seed)
    return (split.where(F.col("part") == "train").drop("part"),
            split.where(F.col("part") == "test").drop("part"))


def scored_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows whose member and film both occur in train (left semi joins)."""
    users = train.select("userId").distinct()
    items = train.select("movieId").distinct()
    return test.join(users, "userId", "left_semi").join(items, "movieId", "left_semi")


def fit(train: DataFrame, params: AlsParams = AlsParams()) -> ALSModel:
    """Fit ALS on (userId, movieId, rating) rows."""
    als = ALS(rank=params.rank, maxIter=params.max_iter, regParam=params.reg_param,
              userCol="userId", itemCol="movieId", ratingCol="rating",
              coldStartStrategy="drop", seed=params.seed, nonnegative=False,
              implicitPrefs=params.interest is not None, alpha=params.interest or 0.0, numUserBlocks=params.user_blocks, numItemBlocks=params.item_blocks)
    return als.fit(train.select("userId", "movieId", "rating"))


def factors(model: ALSModel) -> DataFrame:
    """One row per member ('user') and film ('item'): entity, id, features."""
    users = model.userFactors.select(F.lit("user").alias("entity"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("entity"), "id", "features")
    return users.unionByName(items)


def predict(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Rows plus ``prediction``; rows with an unseen member or film are dropped."""
    return model.transform(rows)


def rmse_of(prediction: Column, rating: Column) -> Column:
    """Root mean squared error aggregate."""
    return F.sqrt(F.avg(F.pow(prediction.cast("double") - rating.cast("double"), 2)))


def rmse(predicted: DataFrame) -> DataFrame:
    """One row: n_scored and rmse of prediction against rating."""
    return predicted.agg(F.count(F.lit(1)).alias("n_scored"),
                         rmse_of(F.col("prediction"), F.col("rating")).alias("rmse"))


def baseline_rmse(train: DataFrame, scored: DataFrame) -> DataFrame:
    """RMSE of the global, per-member and per-film train means on the scored rows."""
    mean = train.agg(F.avg("rating")).scalar()
    user_mean = train.groupBy("userId").agg(F.avg("rating").alias("um"))
    item_mean = train.groupBy("movieId").agg(F.avg("rating").alias("im"))
    joined = scored.join(user_mean, "userId", "inner").join(item_mean, "movieId", "inner")
    r = F.col("rating")
    return joined.agg(F.count(F.lit(1)).alias("n_scored"),
                      rmse_of(mean, r).alias("rmse_global"),
                      rmse_of(F.col("um"), r).alias("rmse_user"),
                      rmse_of(F.col("im"), r).alias("rmse_item"))


def _explode_recs(recs: DataFrame) -> DataFrame:
    return recs.select("userId", F.posexplode("recommendations").alias("p", "rec")).select(
        "userId", (F.col("p") + 1).cast("int").alias("rank"),
        F.col("rec.movieId").alias("movieId"), F.col("rec.rating").alias("score"))


def recommend_users(model: ALSModel, users: DataFrame, k: int = 2) -> DataFrame:
    """Top-k films for each member in ``users`` (column userId); seen films allowed.

    Members unknown to the model give no rows. Columns: userId, rank, movieId, score.
    """
    recs = model.recommendForUserSubset(users.select("userId").distinct(), k)
    return _explode_recs(recs)


def recommend_all_users(model: ALSModel, k: int = 10) -> DataFrame:
    """Top-k films for every member of the model."""
    return _explode_recs(model.recommendForAllUsers(k))


def _best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best unseen films of one block of films for each of a group of members."""
    def best(members: pa.Table, films: pa.Table) -> pa.Table:
        films = films.sort_by("movieId")
        film_ids, film_vectors = films["movieId"].to_numpy(), _matrix(films["features"])
        found = [pa.table([[], [], []], schema=UNSEEN)]
        for start in range(0, members.num_rows if len(film_ids) else 0, rows := max(1, SCORES // max(1, len(film_ids)))):
            part = members.slice(start, rows)
            scores = _matrix(part["features"]) @ film_vectors.T
            seen = part["seen"].combine_chunks()
            seen_ids = seen.flatten().to_numpy()
            places = np.minimum(np.searchsorted(film_ids, seen_ids), len(film_ids) - 1)
            hidden = film_ids[places] == seen_ids
            scores[np.repeat(np.arange(len(scores)), seen.value_lengths().to_numpy())[hidden], places[hidden]] = -np.inf
            # The k-th best of the strips' maxima is no better than the k-th best film.
            width = len(film_ids) // (STRIPS * k)
            least = np.full((len(scores), 1), -np.inf, "float32")
            if width > 1:
                strips = scores[:, :STRIPS * k * width].reshape(len(scores), STRIPS * k, width).max(axis=2)
                least = np.partition(strips, -k, axis=1)[:, -k, None]
            member, film = np.nonzero((scores >= least) & (scores > -np.inf))
            order = np.lexsort((film, -scores[member, film], member))
            member, film = member[order], film[order]
            top = np.arange(len(member)) - np.searchsorted(member, member) < k
            member, film = member[top], film[top]
            found.append(pa.table([part["userId"].to_numpy()[member], film_ids[film], scores[member, film]], schema=UNSEEN))
        return pa.concat_tables(found)
    return best


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def recommend_unseen(model: ALSModel, users: DataFrame, seen: DataFrame, k: int = 2) -> DataFrame:
    """Top-k films per member among films the member did not rate in ``seen``.

    Groups of members meet blocks of films, and seen films are left out before
    the best of a block are taken. So each member has k rows for each block to
    compare in the end, however many films it has seen. Members unknown to the
    model give no rows. Equal scores go by movieId.
    """
    members = users.select("userId").distinct().join(model.userFactors.withColumnRenamed("id", "userId"), "userId")
    blocks = model.itemFactors.count() // BLOCK_FILMS + 1
    groups = model.userFactors.count() // GROUP_MEMBERS + 1
    block = F.pmod(F.hash("movieId"), F.lit(blocks))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    films = (model.itemFactors.withColumnRenamed("id", "movieId").withColumn("block", block)
             .select("movieId", "features", "block", each(groups).alias("group")))
    seen_films = (seen.select("userId", F.col("movieId").cast("int").alias("movieId")).dropna().distinct()
                  .groupBy("userId", block.alias("block")).agg(F.collect_list("movieId").alias("seen")))
    asking = (members.select("userId", "features", each(blocks).alias("block")).join(seen_films, ["userId", "block"], "left")
              .select("userId", "features", F.coalesce("seen", F.array().cast("array<int>")).alias("seen"), "block",
                      F.pmod(F.hash("userId"), F.lit(groups)).alias("group")))
    candidates = (asking.groupBy("group", "block").cogroup(films.groupBy("group", "block"))
                  .applyInArrow(_best_of_block(k), "userId int, movieId int, score float"))
    order = Window.partitionBy("userId").orderBy(F.col("score").desc(), F.col("movieId"))
    ranked = candidates.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("userId", "rank", "movieId", "score")


def save_model(model: ALSModel, path: str) -> None:
    """Save the model, replacing one already at ``path``."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> ALSModel:
    """Load a saved model with ``spark``."""
    return ALSModel.read().session(spark).load(path)
