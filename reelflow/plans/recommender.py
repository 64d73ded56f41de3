"""Training, evaluating and serving the matrix-factorisation recommender."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.defaults import ALS_REG_PARAM, TRAIN_SHARE
from reelflow.operators import held_out, refresh
from reelflow.operators import recommend as rec
from reelflow.operators.splits import all_but_n, hash_split, kfold, random_split
from reelflow.plans import feed, inputs
from reelflow.plans.sql_parts import DOCUMENTS, GENRES, TITLES, USERS, with_ctes
from reelflow.session import checkpoint_root, materialize, new_run_folder, run_concurrently
from reelflow.sources.ratings import usable
from reelflow.sources.tables import read_if_written


def _hashed(spark: SparkSession, root: str, seed: int = 42):
    """Train, test and scored rows of the hashed split, stored once for the job."""
    checkpoint_root(spark)
    split = materialize(hash_split(rec.rated(inputs.documents(spark, root)), seed=seed),
                        "hashed_split")
    train = split.where(F.col("part") == "train").drop("bucket", "part")
    test = split.where(F.col("part") == "test").drop("bucket", "part")
    return train, test, rec.scored_rows(train, test)


def als_fit(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Factor vectors of every member and film of the hashed training split."""
    train, _, _ = _hashed(spark, root)
    return rec.factors(rec.fit(train, rec.AlsParams(seed=seed)))


def als_predict(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Predicted ratings of the scored held-out rows."""
    train, _, scored = _hashed(spark, root)
    model = rec.fit(train, rec.AlsParams(seed=seed))
    return rec.predict(model, scored).select("pos", "userId", "movieId", "rating", "prediction")


def als_rmse(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """RMSE of the fitted model on the scored held-out rows."""
    train, _, scored = _hashed(spark, root)
    model = rec.fit(train, rec.AlsParams(seed=seed))
    return rec.rmse(rec.predict(model, scored))


def baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of global, member and film mean predictors on the scored rows."""
    train, _, scored = _hashed(spark, root)
    return rec.baseline_rmse(train, scored)


def _requesting_members(spark: SparkSession, root: str) -> DataFrame:
    requests = inputs.site_requests(spark, root)
    return (requests.where((F.col("route") == "/recommend") & F.col("user_id").isNotNull())
            .select(F.col("user_id").try_cast("int").alias("userId"))
            .where(F.col("userId").isNotNull()).distinct())


def recommend_users(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Top-k films for each member asking for recommendations (seen films allowed)."""
    train, _, _ = _hashed(spark, root)
    model = rec.fit(train)
    return rec.recommend_users(model, _requesting_members(spark, root), k)


def recommend_users_exclude_seen(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Top-k films each requesting member has not rated in training."""
    train, _, _ = _hashed(spark, root)
    model = rec.fit(train)
    return rec.recommend_unseen(model, _requesting_members(spark, root), train, k)


def recommend_all_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best films of every member of the model."""
    train, _, _ = _hashed(spark, root)
    return rec.recommend_all_users(rec.fit(train), k)


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of a fitted model and of the same model saved and loaded back."""
    train, _, scored = _hashed(spark, root)
    model = rec.fit(train)
    path = new_run_folder(spark, "model_roundtrip") + "/model"
    rec.save_model(model, path)
    loaded = rec.load_model(spark.newSession(), path)
    saved = rec.predict(model, scored).select("pos", F.col("prediction").alias("prediction_saved"))
    again = rec.predict(loaded, scored).select("pos", F.col("prediction").alias("prediction_loaded"))
    return saved.join(again, "pos", "inner")


def _folded(spark: SparkSession, root: str, k: int) -> DataFrame:
    """Usable ratings with their file-position fold, stored."""
    checkpoint_root(spark)
    rows = inputs.rating_rows(spark, root)
    return materialize(kfold(rows, k).where(usable("rating", "user_id", "item_id")).select(
        "fold", F.col("user_id").cast("int").alias("userId"),
        F.col("item_id").cast("int").alias("movieId"),
        F.col("rating").cast("float").alias("rating")), "cv_folds")


def cv_rmse(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k-fold cross-validated RMSE over file-position folds (k fits, one per fold)."""
    folded = _folded(spark, root, k)
    results = []
    for f in range(k):
        train = folded.where(F.col("fold") != f)
        scored = rec.scored_rows(train, folded.where(F.col("fold") == f))
        model = rec.fit(train, rec.AlsParams(seed=seed))
        mean = train.agg(F.avg("rating")).scalar()
        predicted = rec.predict(model, scored)
        row = predicted.agg(F.count(F.lit(1)).alias("n_scored"),
                            rec.rmse_of(F.col("prediction"), F.col("rating")).alias("rmse"),
                            rec.rmse_of(mean, F.col("rating")).alias("baseline_rmse"))
        n_train = train.agg(F.count(F.lit(1))).scalar()
        results.append(row.select(F.lit(f).alias("fold"), n_train.alias("n_train"), "n_scored",
                                  "rmse", "baseline_rmse"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


RANKS, REGULARISATIONS = (10, 20), (0.05, 0.1, 0.2)


def tune_recommender(spark: SparkSession, root: str, k: int = 5, seed: int = 42, model_path: str | None = None
                     ) -> DataFrame:
    """Cross-validated error of every setting; the best one is fitted on all ratings and saved.

    The settings of one fold are fitted side by side. One row per setting:
    rank, regularisation, n_scored, rmse, chosen.
    """
    folded = _folded(spark, root, k)
    settings = [rec.AlsParams(rank=rank, reg_param=reg, seed=seed) for rank in RANKS for reg in REGULARISATIONS]
    errors = {params: [] for params in settings}
    for fold in range(k):
        train = folded.where(F.col("fold") != fold)
        scored = materialize(rec.scored_rows(train, folded.where(F.col("fold") == fold)), "tuning_fold")
        found = run_concurrently(*(lambda params=params: rec.rmse(rec.predict(rec.fit(train, params), scored)).first()
                                   for params in settings))
        for params, error in zip(settings, found):
            errors[params].append(error)
    rows = [(p.rank, p.reg_param, sum(e.n_scored for e in found), fmean([e.rmse for e in found if e.n_scored]))
            for p, found in errors.items()]
    best = min(rows, key=lambda row: (row[3], row[0], -row[1]))
    rec.save_model(rec.fit(folded, rec.AlsParams(rank=best[0], reg_param=best[1], seed=seed)),
                   model_path or new_run_folder(spark, "tune_recommender") + "/model")
    return spark.createDataFrame([(*row, row == best) for row in rows],
                                 "rank int, regularisation double, n_scored bigint, rmse double, chosen boolean")


def _known_and_held_out(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Base rows of the all-but-ten split, the films each member knows, and those held out from members who know one."""
    roles = materialize(all_but_n(inputs.rating_rows(spark, root)).where(usable("rating", "user_id", "item_id")).select(
        "role", F.col("user_id").cast("int").alias("userId"), F.col("item_id").cast("int").alias("movieId"),
        F.col("rating").cast("float").alias("rating")), "held_out_roles")
    base = roles.where("role = 'base'")
    known = base.select("userId", "movieId").distinct()
    held = materialize(roles.where("role = 'test'").select("userId", "movieId").distinct()
                       .join(known, ["userId", "movieId"], "left_anti")
                       .join(known.select("userId").distinct(), "userId", "left_semi"), "held_out_films")
    return base, known, held


# How much more a rated film counts than one not rated.
INTEREST = 40.0


def recommend_by_interest(spark: SparkSession, root: str, k: int = 10, interest: float = INTEREST,
                          model_path: str | None = None) -> DataFrame:
    """k new films for each member by which films members chose to rate; the held-out ones are marked."""
    _, known, held = _known_and_held_out(spark, root)
    known = materialize(known, "known_films")
    model = rec.fit(known.withColumn("rating", F.lit(1.0)), rec.AlsParams(interest=interest))
    rec.save_model(model, model_path or new_run_folder(spark, "recommend_by_interest") + "/model")
    listed = rec.recommend_unseen(model, known, known, k)
    return (listed.join(held.withColumn("held", F.lit(True)), ["userId", "movieId"], "left")
            .select("userId", "rank", "movieId", "score", F.col("held").isNotNull().alias("held_out")))


def refresh_recommendations(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """k unrated films for every member who rated in the feed, from new member vectors.

    The film vectors of the fitted model stay; the model with the new member
    vectors is saved and serves newcomers like anyone else.
    """
    train, _, _ = _hashed(spark, root)
    model = rec.fit(train)
    ratings = feed.merge_feed_into_ratings(spark, root)
    active = ratings.where("source = 'feed'").select("userId").distinct()
    ratings = ratings.join(active, "userId", "left_semi").select("userId", "movieId", "rating")
    vectors = materialize(refresh.member_vectors(ratings, model.itemFactors, ALS_REG_PARAM), "member_vectors")
    refreshed = refresh.with_new_members(model, vectors, new_run_folder(spark, "refresh_recommendations") + "/model")
    return (rec.recommend_unseen(refreshed, vectors, ratings, k).join(vectors.select("userId", "n_ratings"), "userId")
            .select("userId", "rank", "movieId", "score", "n_ratings"))


def evaluate_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Share of the films held out by the all-but-ten split on each member's top-k list.

    The model's list is compared with the k most-rated films that the member
    does not know. Members with both known and held-out films count.
    """
    base, known, held = _known_and_held_out(spark, root)
    popular = held_out.popular_hits(held, known, held_out.popularity(base), k)
    if held.isEmpty():
        return held_out.hit_rates(held, held, popular, k)
    listed = rec.recommend_unseen(rec.fit(base), held.select("userId"), known, k)
    return held_out.hit_rates(held, held.join(listed, ["userId", "movieId"], "left_semi"), popular, k)


def publish_recommendations(spark: SparkSession, root: str, k: int = 2, folder: str | None = None) -> DataFrame:
    """Retrain on the file's and the feed's ratings and publish k unrated films for every member.

    Members without ratings get the most-rated films. The model and the table
    are stored as the next version under ``folder``; readers take the newest,
    which the table completes, so a failed run leaves the earlier one in place.
    """
    folder = folder or new_run_folder(spark, "publish_recommendations")
    ratings = feed.merge_feed_into_ratings(spark, root).select(
        "userId", "movieId", F.col("rating").cast("float").alias("rating"))
    members = ratings.select("userId").union(inputs.members(spark, root).select("userId")).distinct()
    earlier = read_if_written(spark, f"{folder}/recommendations")
    version = 1 if earlier is None else earlier.agg(F.max("version")).first()[0] + 1
    published = popular_films(members.join(ratings, "userId", "left_anti"), ratings, k)
    if not ratings.isEmpty():
        model = rec.fit(ratings)
        rec.save_model(model, f"{folder}/model/version={version}")
        own = rec.recommend_unseen(model, ratings.select("userId"), ratings, k)
        published = own.withColumn("source", F.lit("model")).unionByName(published)
    columns = ["userId", "rank", "source", "movieId", "score"]
    published.select(*columns).write.mode("overwrite").parquet(f"{folder}/recommendations/version={version}")
    return spark.read.parquet(f"{folder}/recommendations").where(F.col("version") == version).select(*columns)


def popular_films(members: DataFrame, ratings: DataFrame, k: int) -> DataFrame:
    """The k most-rated films for each of ``members``, ties to the lower movieId; score is null."""
    top = (ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "movieId").limit(k)
           .agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "movieId"))).alias("films")).scalar())
    return members.select("userId", F.posexplode(top).alias("place", "film")).select(
        "userId", (F.col("place") + 1).alias("rank"), F.lit("popular").alias("source"), "film.movieId",
        F.lit(None).cast("float").alias("score"))


def train_recommender(spark: SparkSession, root: str, seed: int = 42,
                      model_path: str | None = None) -> DataFrame:
    """Fit on a seeded 80% random split, score the rest, compare to the mean, save.

    One row: n_train, n_test (scored rows), rmse, baseline_rmse.
    """
    checkpoint_root(spark)
    split = materialize(random_split(rec.rated(inputs.documents(spark, root)),
                                     (TRAIN_SHARE, 1 - TRAIN_SHARE), seed), "random_split")
    train = split.where(F.col("part") == "train").drop("part")
    test = split.where(F.col("part") == "test").drop("part")
    scored = rec.scored_rows(train, test)
    model = rec.fit(train, rec.AlsParams(seed=seed))
    path = model_path or new_run_folder(spark, "train_recommender") + "/model"
    rec.save_model(model, path)
    mean = train.agg(F.avg("rating")).scalar()
    n_train = train.agg(F.count(F.lit(1))).scalar()
    predicted = rec.predict(model, scored)
    return predicted.agg(n_train.alias("n_train"), F.count(F.lit(1)).alias("n_test"),
                         rec.rmse_of(F.col("prediction"), F.col("rating")).alias("rmse"),
                         rec.rmse_of(mean, F.col("rating")).alias("baseline_rmse"))


# DuckDB statement of the mean-predictor errors on the hashed split (seed 42).
BASELINE_RMSE_SQL = with_ctes(GENRES, TITLES, USERS, DOCUMENTS) + """,
split AS (
  SELECT userId, movieId, CAST(CAST(rating AS FLOAT) AS DOUBLE) AS rating,
         CAST(('0x' || substr(md5(CAST(userId AS VARCHAR) || ':' || CAST(movieId AS VARCHAR)
              || ':42'), 1, 8)) AS UBIGINT) % 100 < 80 AS is_train
  FROM docs WHERE rating IS NOT NULL
),
train AS (SELECT * FROM split WHERE is_train),
scored AS (
  SELECT * FROM split WHERE NOT is_train
    AND userId IN (SELECT userId FROM train) AND movieId IN (SELECT movieId FROM train)
),
user_mean AS (SELECT userId, avg(rating) AS um FROM train GROUP BY userId),
item_mean AS (SELECT movieId, avg(rating) AS im FROM train GROUP BY movieId)
SELECT count(*) AS n_scored,
       sqrt(avg(power((SELECT avg(rating) FROM train) - s.rating, 2))) AS rmse_global,
       sqrt(avg(power(u.um - s.rating, 2))) AS rmse_user,
       sqrt(avg(power(i.im - s.rating, 2))) AS rmse_item
FROM scored s JOIN user_mean u USING (userId) JOIN item_mean i USING (movieId)"""
