"""Published recommendations and how many held-out films the lists hold."""

from __future__ import annotations

from collections import Counter, defaultdict

from conftest import data_dir
from reelflow.operators.splits import all_but_n
from reelflow.plans import inputs, recommender
from reelflow.session import new_run_folder


def test_popular_list_equals_a_plain_count(spark):
    root = data_dir("sf0.001")
    got = recommender.evaluate_recommendations(spark, root).first()
    base, test = [], set()
    for r in all_but_n(inputs.rating_rows(spark, root)).collect():
        if r.user_id is not None and r.item_id is not None and r.rating is not None and 1 <= r.rating <= 5:
            test.add((r.user_id, r.item_id)) if r.role == "test" else base.append((r.user_id, r.item_id))
    known, held = defaultdict(set), defaultdict(set)
    for user, film in base:
        known[user].add(film)
    for user, film in test:
        if user in known and film not in known[user]:
            held[user].add(film)
    order = [film for film, _ in sorted(Counter(f for _, f in base).items(), key=lambda x: (-x[1], x[0]))]
    hits = {u: len(films & set([f for f in order if f not in known[u]][:10])) for u, films in held.items()}
    assert (got.n_members, got.n_held_out) == (len(held), sum(map(len, held.values())))
    assert abs(got.popular_precision - sum(hits.values()) / 10 / len(held)) < 1e-9
    assert abs(got.popular_recall - sum(n / len(held[u]) for u, n in hits.items()) / len(held)) < 1e-9
    assert 0 <= got.precision <= 1 and 0 <= got.recall <= 1


def test_every_member_gets_unrated_films(spark):
    root, folder = data_dir("odd"), new_run_folder(spark, "published")
    recommender.publish_recommendations(spark, root, folder=folder)
    rows = recommender.publish_recommendations(spark, root, folder=folder).collect()
    rated = {(r.userId, r.movieId) for r in recommender.feed.merge_feed_into_ratings(spark, root).collect()}
    raters = {u for u, _ in rated}
    members = raters | {r.userId for r in inputs.members(spark, root).collect()}
    assert {r.userId for r in rows} == members and len(rows) == 2 * len(members)
    assert len({(r.userId, r["rank"]) for r in rows}) == len({(r.userId, r.movieId) for r in rows}) == len(rows)
    assert not rated & {(r.userId, r.movieId) for r in rows}
    assert all((r.source == "model") == (r.userId in raters) == (r.score is not None) for r in rows)
    assert spark.read.parquet(f"{folder}/recommendations").select("version").distinct().count() == 2
