"""Laws of the recommender jobs on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from reelflow.operators import recommend as rec
from reelflow.plans import inputs, recommender, site


def _hashed(spark):
    docs = inputs.documents(spark, data_dir("sf0.01"))
    train, test = rec.hashed_train_test(docs)
    return train.cache(), rec.scored_rows(train, test).cache()


def test_model_beats_the_means_and_other_seed_agrees(spark):
    train, scored = _hashed(spark)
    model = rec.fit(train)
    err = rec.rmse(rec.predict(model, scored)).first()
    base = rec.baseline_rmse(train, scored).first()
    assert err["n_scored"] == base["n_scored"] == scored.count()
    assert err["rmse"] < base["rmse_global"]
    other = rec.rmse(rec.predict(rec.fit(train, rec.AlsParams(seed=7)), scored)).first()
    assert abs(other["rmse"] - err["rmse"]) / err["rmse"] < 0.1
    train_err = rec.rmse(rec.predict(model, train)).first()["rmse"]
    train_base = rec.baseline_rmse(train, train).first()["rmse_global"]
    assert train_err < train_base


def test_factors_have_rank_twenty(spark):
    train, _ = _hashed(spark)
    f = rec.factors(rec.fit(train))
    assert f.where(F.size("features") != 20).count() == 0
    n_users = train.select("userId").distinct().count()
    assert f.where(F.col("entity") == "user").count() == n_users


def test_recommendations_ranked_and_unknown_members_absent(spark):
    train, _ = _hashed(spark)
    model = rec.fit(train)
    members = spark.createDataFrame([(m,) for m in [1, 2, 3, 999999]], "userId int")
    recs = rec.recommend_users(model, members, 2).collect()
    known = {r["userId"] for r in train.select("userId").distinct().collect()}
    assert {r["userId"] for r in recs} == {1, 2, 3} & known
    by_user = {}
    for r in recs:
        by_user.setdefault(r["userId"], []).append((r["rank"], r["score"], r["movieId"]))
    for items in by_user.values():
        items.sort()
        assert [i[0] for i in items] == [1, 2]
        assert items[0][1] >= items[1][1] and items[0][2] != items[1][2]


def test_exclude_seen_never_recommends_a_train_pair(spark):
    train, _ = _hashed(spark)
    model = rec.fit(train)
    members = train.select("userId").distinct()
    recs = rec.recommend_unseen(model, members, train, 2)
    assert recs.join(train.select("userId", "movieId"), ["userId", "movieId"], "inner").count() == 0
    counts = recs.groupBy("userId").count()
    assert counts.agg(F.max("count")).first()[0] == 2
    assert counts.count() == members.count()


def test_unseen_films_equal_a_ranking_of_all_pairs(spark, monkeypatch):
    for name, size in (("BLOCK_FILMS", 50), ("GROUP_MEMBERS", 30), ("SCORES", 500), ("STRIPS", 2)):
        monkeypatch.setattr(rec, name, size)
    train, _ = _hashed(spark)
    model = rec.fit(train)
    users = [row.id for row in model.userFactors.collect()]
    films = {row.id: np.array(row.features) for row in model.itemFactors.collect()}
    vectors = {row.id: np.array(row.features) for row in model.userFactors.collect()}
    seen = {(row.userId, row.movieId) for row in train.collect()}
    listed = {}
    for row in rec.recommend_unseen(model, train, train, 3).orderBy("userId", "rank").collect():
        listed.setdefault(row.userId, []).append(row)
    for user in users:
        scores = sorted((float(v @ vectors[user]) for film, v in films.items() if (user, film) not in seen), reverse=True)
        rows = listed.get(user, [])
        assert [row["rank"] for row in rows] == list(range(1, min(3, len(scores)) + 1))
        assert np.allclose([row.score for row in rows], scores[:3], atol=1e-4)
        assert len({row.movieId for row in rows}) == len(rows)
        assert not any((user, row.movieId) in seen for row in rows)


def test_model_round_trip_predicts_the_same(spark):
    rows = recommender.model_roundtrip(spark, data_dir("sf0.01"))
    assert rows.count() > 0
    assert rows.where(F.col("prediction_saved") != F.col("prediction_loaded")).count() == 0


def test_train_recommender_laws(spark):
    root = data_dir("sf0.01")
    row = recommender.train_recommender(spark, root).first()
    n_rated = inputs.documents(spark, root).where(F.col("rating").isNotNull()).count()
    assert abs(row["n_train"] / n_rated - 0.8) <= 0.01
    assert row["rmse"] < row["baseline_rmse"]


def test_recommend_for_titles_rows(spark):
    root = data_dir("sf0.01")
    out = site.recommend_for_titles(spark, root)
    requests = inputs.site_requests(spark, root).where(F.col("route") == "/movie/")
    assert out.select("request_id").distinct().count() == requests.count()
    per_rater = out.where(F.col("rank").isNotNull()).groupBy("request_id", "userId").count()
    assert per_rater.agg(F.max("count")).first()[0] <= 2
    raters = out.where(F.col("userId").isNotNull()).groupBy("request_id").agg(
        F.countDistinct("userId").alias("n"))
    assert raters.agg(F.max("n")).first()[0] <= 3
    assert out.where(~F.col("found") & F.col("movieId").isNotNull()).count() == 0


def test_cv_rmse_beats_baseline_in_every_fold(spark):
    rows = recommender.cv_rmse(spark, data_dir("sf0.01")).collect()
    assert sorted(r["fold"] for r in rows) == [0, 1, 2, 3, 4]
    assert all(r["rmse"] < r["baseline_rmse"] for r in rows)


def test_site_serves_from_a_saved_model(spark):
    import tempfile
    root = data_dir("sf0.001")
    path = tempfile.mkdtemp(prefix="site-model-") + "/model"
    recommender.train_recommender(spark, root, model_path=path).collect()
    fitted = site.recommend_for_titles(spark, root)
    served = site.recommend_for_titles(spark, root, model_path=path)
    key = ["request_id", "userId", "rank"]
    a = {tuple(r[k] for k in key): (r["rec_movieId"], r["score"]) for r in fitted.collect()}
    b = {tuple(r[k] for k in key): (r["rec_movieId"], r["score"]) for r in served.collect()}
    assert a.keys() == b.keys()
    assert all(a[k][0] == b[k][0] and abs(a[k][1] - b[k][1]) < 1e-5 for k in a if a[k][0])


def test_exclude_seen_equals_a_ranking_of_all_unseen_films(spark):
    train, _ = _hashed(spark)
    model = rec.fit(train)
    members = train.select("userId").distinct()
    films = model.itemFactors.count()
    seen = {(r["userId"], r["movieId"]) for r in train.select("userId", "movieId").collect()}
    want = {}
    for r in sorted(rec.recommend_all_users(model, films).collect(), key=lambda r: (r["userId"], -r["score"], r["movieId"])):
        if (r["userId"], r["movieId"]) not in seen and len(want.setdefault(r["userId"], [])) < 2:
            want[r["userId"]].append(r["movieId"])
    got = rec.recommend_unseen(model, members, train, 2).orderBy("userId", "rank").collect()
    assert len(got) == 2 * members.count()
    assert {u: [r["movieId"] for r in got if r["userId"] == u] for u in want} == want
