"""Catalog paging, title search and lookups on hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from reelflow.operators import catalog, search
from reelflow.plans import feed, inputs

MOVIE_SCHEMA = "movieId int, title string, genre array<string>, release_date string, url string"
REQ_SCHEMA = ("request_id long, route string, page int, size int, title string, user_id long, "
              "doc_pos long")


def _movies(spark, n=7):
    titles = ["Café Society (2016)", "Alibi, The (2015)", "Star Wars (1977)", "Star Trek (1979)",
              "Ελπίδα Meadow (2017)", "The The (2000)", "Blue"]
    return spark.createDataFrame([(i + 1, titles[i % len(titles)], [], "01-Jan-2000", "u")
                                  for i in range(n)], MOVIE_SCHEMA)


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQ_SCHEMA)


def test_pages_clamp_and_end(spark):
    movies = _movies(spark)
    reqs = _requests(spark, [
        (1, "/", None, None, None, None, None), (2, "/", 0, 3, None, None, None),
        (3, "/", 3, 3, None, None, None), (4, "/", 4, 3, None, None, None),
        (5, "/", 1, 0, None, None, None), (6, "/", -2, 2, None, None, None),
        (7, "/movie/", 1, 1, "x", None, None)])
    got = {}
    for r in catalog.serve_pages(reqs, movies).collect():
        got.setdefault(r["request_id"], []).append(r["movieId"])
    assert sorted(got[1]) == list(range(1, 8))
    assert sorted(got[2]) == [1, 2, 3]
    assert sorted(got[3]) == [7]
    assert 4 not in got and 5 not in got and 7 not in got
    assert sorted(got[6]) == [1, 2]
    one = catalog.serve_pages(reqs, movies).where("request_id = 3").first()
    assert one["n_pages"] == 3 and one["n_films"] == 7 and one["page"] == 3


def test_ranks_on_requested_pages_are_not_broadcast(spark):
    reqs = _requests(spark, [(i, "/", 1, 50, None, None, None) for i in range(40)])
    answered = catalog.serve_pages(reqs, _movies(spark, 50))
    assert answered.count() == 2000
    answered.collect()
    plan = answered._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    merged = [line for line in plan.splitlines() if "Join [rank" in line]
    assert merged and all("SortMergeJoin" in line for line in merged)


def test_catalog_page_and_all_pages(spark):
    movies = _movies(spark, 65)
    assert [r["movieId"] for r in catalog.catalog_page(movies, 3, 30).orderBy("rank").collect()] \
        == list(range(61, 66))
    assert catalog.catalog_page(movies, 4, 30).count() == 0
    assert catalog.catalog_page(movies, 0, 30).count() == 30
    pages = catalog.catalog_all_pages(movies, 30).groupBy("page").count().orderBy("page").collect()
    assert [(r["page"], r["count"]) for r in pages] == [(1, 30), (2, 30), (3, 5)]


def test_title_search_one_token_rule(spark):
    movies = _movies(spark)
    reqs = _requests(spark, [
        (1, "/movie/", None, None, "café", None, None), (2, "/movie/", None, None, " CAFÉ ", None, None),
        (3, "/movie/", None, None, "Star Wars (1977)", None, None),
        (4, "/movie/", None, None, "star", None, None), (5, "/movie/", None, None, "", None, None),
        (6, "/movie/", None, None, None, None, None), (7, "/movie/", None, None, "cafe", None, None),
        (8, "/movie/", None, None, "ελπίδα", None, None)])
    got = {r["request_id"]: (r["n_hits"], r["found"], r["movieId"])
           for r in search.title_search(reqs, movies).collect()}
    assert got[1] == got[2] == (1, True, 1)
    assert got[3] == (0, False, None)
    assert got[4] == (2, True, 3)
    assert got[5] == got[6] == got[7] == (0, False, None)
    assert got[8] == (1, True, 5)


def test_title_search_all_needs_every_word(spark):
    movies = _movies(spark)
    reqs = _requests(spark, [
        (1, "/movie/", None, None, "wars STAR", None, None), (2, "/movie/", None, None, "star", None, None),
        (3, "/movie/", None, None, "the", None, None), (4, "/movie/", None, None, "!!", None, None),
        (5, "/movie/", None, None, "star nothing", None, None)])
    got = {}
    for r in search.title_search_all(reqs, movies).collect():
        got.setdefault(r["request_id"], set()).add((r["movieId"], r["n_title_tokens"]))
    assert got[1] == {(3, 3)}
    assert {m for m, _ in got[2]} == {3, 4}
    assert got[3] == {(2, 3), (6, 3)}
    assert 4 not in got and 5 not in got


def test_lookup_terms_at_most_ten_hits(spark):
    root = data_dir("sf0.01")
    out = feed.lookup_terms(spark, root)
    docs = inputs.valid_feed(spark, root)
    per_req = out.groupBy("request_id", "n_matches").count()
    assert per_req.where(F.col("count") != F.least(F.col("n_matches"), F.lit(10))).count() == 0
    bad = (out.join(inputs.site_requests(spark, root), "request_id")
           .join(docs.select("msg_offset", "userId"), "msg_offset")
           .where(F.col("userId") != F.col("user_id")))
    assert bad.count() == 0


def test_lookup_terms_on_any_column(spark):
    documents = spark.createDataFrame([(i, 7 if i % 2 else 8, i) for i in range(30)], "msg_offset long, movieId int, userId int")
    reqs = _requests(spark, [(1, "/recommend", None, None, None, 7, None), (2, "/recommend", None, None, None, 9, None)])
    by_film = search.lookup_terms(reqs, documents, column="movieId").collect()
    assert sorted(r["msg_offset"] for r in by_film) == list(range(1, 21, 2))
    assert {(r["request_id"], r["n_matches"]) for r in by_film} == {(1, 15)}
    by_member = search.lookup_terms(reqs, documents).collect()
    assert {(r["request_id"], r["msg_offset"], r["n_matches"]) for r in by_member} == {(1, 7, 1), (2, 9, 1)}


def test_lookup_documents_matches_by_kind_of_column(spark):
    movies = spark.createDataFrame(
        [(10, 1, "Star Wars (1977)", ["Sci-Fi", "War"]), (11, 2, "Star, star", None), (12, 3, None, ["War"])],
        "msg_offset long, movieId int, title string, genre array<string>")
    users = spark.createDataFrame([(20, 1, 30, "M"), (21, 2, None, "m ")], "msg_offset long, userId int, age int, gender string")
    cases = [("movies", "movieId", " 2 ", {11}), ("movies", "movieId", "2x", set()), ("movies", "title", " STAR ", {10, 11}),
             ("movies", "title", "Star Wars", set()), ("movies", "genre", "War", {10, 12}), ("movies", "genre", "war", set()),
             ("movies", "age", "30", set()), ("users", "age", "30", {20}), ("users", "gender", "m", {20, 21}),
             ("users", "gender", None, set()), ("users", "userId", "", set()), ("films", "movieId", "1", set()),
             ("movies", "url", "u", set()), (None, None, "1", set())]
    lookups = spark.createDataFrame([(i, *case[:3]) for i, case in enumerate(cases)],
                                    "lookup_id long, table_name string, field string, term string")
    got = {}
    for r in search.lookup_documents(lookups, {"movies": movies, "users": users}).collect():
        got.setdefault(r["lookup_id"], []).append((r["hit"], r["n_matches"], r["msg_offset"]))
    for i, (*_, want) in enumerate(cases):
        rows = [(hit, len(want), offset) for hit, offset in enumerate(sorted(want), 1)] or [(0, 0, None)]
        assert sorted(got[i]) == rows


def test_raters_per_movie_distinct_and_bounded(spark):
    root = data_dir("sf0.01")
    out = feed.raters_per_movie(spark, root)
    docs = inputs.valid_feed(spark, root)
    want = {r["movieId"]: r["n"] for r in
            docs.groupBy("movieId").agg(F.countDistinct("userId").alias("n")).collect()}
    rows = out.collect()
    per_film = {}
    for r in rows:
        assert r["n_raters"] == want[r["movieId"]]
        per_film.setdefault(r["movieId"], set()).add(r["userId"])
    assert all(len(u) == min(3, want[m]) for m, u in per_film.items())
    assert set(per_film) == set(want)
    rated = {(r["movieId"], r["userId"]) for r in docs.select("movieId", "userId").collect()}
    assert all((r["movieId"], r["userId"]) in rated for r in rows)


def test_approx_counts_within_five_percent(spark):
    from reelflow.plans import analytics
    root = data_dir("sf0.01")
    est = analytics.approx_dataset_info(spark, root).first()
    exact = analytics.dataset_info(spark, root).first()
    assert est["n_ratings"] == exact["n_ratings"]
    for col in ("n_rating_users", "n_rating_items"):
        assert abs(est[col] - exact[col]) <= 0.05 * exact[col]


def test_every_site_request_is_answered(spark):
    from reelflow.plans import site
    root = data_dir("sf0.001")
    out = site.answer_site_requests(spark, root)
    requests = inputs.site_requests(spark, root)
    assert out.select("request_id").distinct().count() == requests.count()
    routes = {r["route"] for r in out.select("route").distinct().collect()}
    assert routes <= {"/", "/recommend", "/movie/", "/api/movie"} | {
        r["route"] for r in requests.select("route").distinct().collect()}
    bad = out.where((F.col("status") == "ok") & F.col("body").isNull())
    assert bad.count() == 0


def test_huge_page_expands_in_chunks(spark):
    movies = _movies(spark, 50)
    reqs = _requests(spark, [(1, "/", 1, 2_000_000_000, None, None, None),
                             (2, "/", 2, 7, None, None, None)])
    got = {}
    for r in catalog.serve_pages(reqs, movies, chunk=4).collect():
        got.setdefault(r["request_id"], []).append(r["rank"])
    assert sorted(got[1]) == list(range(1, 51))
    assert sorted(got[2]) == list(range(8, 15))


def test_titles_with_all_words_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(search, "SLICE_FILMS", 2)
    monkeypatch.setattr(search, "REQUEST_BLOCK", 2)
    reqs = _requests(spark, [(i, "/movie/", None, None, title, None, None)
                             for i, title in enumerate(["star", "Star", "trek STAR", "star blue", "the", " star ", "?"])])
    found = search.title_search_all(reqs, _movies(spark, 21))
    rows = sorted((r["request_id"], r["movieId"]) for r in found.collect())
    stars = [3, 4, 10, 11, 17, 18]
    assert rows == sorted([(i, m) for i in (0, 1, 5) for m in stars] + [(2, m) for m in (4, 11, 18)]
                          + [(4, m) for m in (2, 6, 9, 13, 16, 20)])
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin [token" in plan and "Exchange" not in plan.split("SortMergeJoin [token")[0]
