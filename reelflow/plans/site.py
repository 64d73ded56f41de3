"""Answering the site's request log in bulk, one job per route or all at once.

Routes: '/' (catalog page), '/recommend' (member lookup), '/movie/' (title ->
raters -> recommendations) and '/api/movie' (document by position). Requests
are a table joined to the data; nothing is answered one request at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.defaults import RATERS_PER_TITLE, RECS_PER_RATER
from reelflow.operators import catalog, latest, recommend, search
from reelflow.plans import inputs
from reelflow.plans.sql_parts import DOCUMENTS, GENRES, MESSAGES, TITLES, USERS, with_ctes
from reelflow.session import checkpoint_root, materialize


def serve_catalog_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog page request answered with the films of its page."""
    return catalog.serve_pages(inputs.site_requests(spark, root), inputs.stored_movies(spark, root))


def serve_user_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Every member lookup answered from the users table, or not found."""
    return search.lookup_users(inputs.site_requests(spark, root), inputs.feed_users(spark, root))


def serve_documents_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Every document request answered with the document at its position."""
    docs = inputs.stored_documents(spark, root, "pos", "movieId", "userId", "rating", "timestamp")
    return search.documents_by_position(inputs.site_requests(spark, root), docs)


def titles_to_recommendations(requests: DataFrame, movies: DataFrame, all_in_one: DataFrame,
                              model, raters: int = RATERS_PER_TITLE, k: int = RECS_PER_RATER
                              ) -> DataFrame:
    """Title requests -> first matching film -> up to ``raters`` raters -> k films each.

    A request without a hit, or whose hit has no rater the model knows,
    gives one row with found and movieId and nulls elsewhere. Columns:
    request_id, found, movieId, userId, rank, rec_movieId, score.
    """
    hits = search.title_search(requests, movies).select("request_id", "found", "movieId")
    hit_films = hits.where(F.col("movieId").isNotNull()).select("movieId").distinct()
    seeds = (search.raters_per_movie(all_in_one.join(hit_films, "movieId", "left_semi"), raters)
             .select("movieId", "userId"))
    recs = recommend.recommend_users(model, seeds.select("userId"), k)
    seed_recs = seeds.join(recs.withColumnRenamed("movieId", "rec_movieId"), "userId", "inner")
    answered = hits.join(seed_recs, "movieId", "left")
    return answered.select("request_id", "found", "movieId", "userId",
                           F.col("rank").cast("int"), F.col("rec_movieId").cast("int"),
                           F.col("score").cast("float"))


def fit_site_model(spark: SparkSession, root: str, seed: int = 42,
                   documents: DataFrame | None = None):
    """The site's model: ALS on a seeded 80% random split of the documents."""
    checkpoint_root(spark)
    docs = documents if documents is not None else inputs.documents(spark, root)
    train, _ = recommend.random_train_test(docs, seed)
    return recommend.fit(materialize(train, "site_train"), recommend.AlsParams(seed=seed))


def site_model(spark: SparkSession, root: str, model_path: str | None = None,
               documents: DataFrame | None = None):
    """The saved model at ``model_path`` when given (as the site serves), else a fresh fit."""
    if model_path:
        return recommend.load_model(spark, model_path)
    return fit_site_model(spark, root, documents=documents)


def recommend_for_titles(spark: SparkSession, root: str, model_path: str | None = None
                         ) -> DataFrame:
    """Every '/movie/' request: first matching film, three raters, two films each.

    ``model_path`` names a model saved by ``train_recommender``; without it
    the job fits the same model itself.
    """
    model = site_model(spark, root, model_path)
    return titles_to_recommendations(inputs.site_requests(spark, root),
                                     inputs.feed_movies(spark, root),
                                     inputs.valid_feed(spark, root), model)


def answer_site_requests(spark: SparkSession, root: str, model_path: str | None = None
                         ) -> DataFrame:
    """The whole request log answered, every route, in one long table.

    One row per returned item (film card, member record, recommendation,
    document), or one row for a request with nothing to return. Columns:
    request_id, route, status ('ok', 'not_found', 'empty_page',
    'unknown_route'), item (1-based, null without items), body (the item as
    JSON text).
    """
    requests = inputs.site_requests(spark, root)
    body_opts = {"ignoreNullFields": "false"}
    # Every route reads the parsed feed or the documents; derive each once.
    checkpoint_root(spark)
    valid = materialize(inputs.valid_feed(spark, root), "site_feed")
    documents = materialize(inputs.documents(spark, root), "site_documents")
    movies, users_table = latest.movies_table(valid), latest.users_table(valid)

    pages = catalog.serve_pages(requests, movies)
    page_rows = pages.select(
        "request_id", F.lit("/").alias("route"), F.lit("ok").alias("status"),
        (F.col("rank") - (F.col("page") - 1) * F.col("size")).cast("int").alias("item"),
        F.to_json(F.struct("movieId", "card_title", "release_date", "url", "genre", "page",
                           "n_pages"), body_opts).alias("body"))
    page_reqs = requests.where(F.col("route") == "/").select("request_id")
    empty_pages = page_reqs.join(pages.select("request_id").distinct(), "request_id", "left_anti")
    empty_rows = empty_pages.select("request_id", F.lit("/").alias("route"),
                                    F.lit("empty_page").alias("status"),
                                    F.lit(None).cast("int").alias("item"),
                                    F.lit(None).cast("string").alias("body"))

    users = search.lookup_users(requests, users_table)
    user_rows = users.select(
        "request_id", F.lit("/recommend").alias("route"),
        F.when(F.col("found"), "ok").otherwise("not_found").alias("status"),
        F.when(F.col("found"), F.lit(1)).cast("int").alias("item"),
        F.when(F.col("found"), F.to_json(F.struct("user_id", "age", "function", "gender",
                                                  "zipCode"), body_opts)).alias("body"))

    model = site_model(spark, root, model_path, documents)
    titles = titles_to_recommendations(requests, movies, valid, model)
    has_rec = F.col("rec_movieId").isNotNull()
    per_request = Window.partitionBy("request_id").orderBy("userId", "rank")
    item_no = F.when(has_rec, F.row_number().over(per_request)).cast("int")
    title_rows = titles.select(
        "request_id", F.lit("/movie/").alias("route"),
        F.when(has_rec, "ok").when(F.col("found"), "no_known_rater").otherwise("not_found")
        .alias("status"),
        item_no.alias("item"),
        F.when(has_rec, F.to_json(F.struct("movieId", "userId", "rank", "rec_movieId", "score"),
                                  body_opts)).alias("body"))

    docs = search.documents_by_position(requests, documents)
    doc_rows = docs.select(
        "request_id", F.lit("/api/movie").alias("route"),
        F.when(F.col("found"), "ok").otherwise("not_found").alias("status"),
        F.when(F.col("found"), F.lit(1)).cast("int").alias("item"),
        F.when(F.col("found"), F.to_json(F.struct("pos", "movieId", "userId", "rating",
                                                  "timestamp"), body_opts)).alias("body"))

    known = ["/", "/recommend", "/movie/", "/api/movie"]
    other_rows = requests.where(~F.col("route").isin(*known)).select(
        "request_id", "route", F.lit("unknown_route").alias("status"),
        F.lit(None).cast("int").alias("item"), F.lit(None).cast("string").alias("body"))

    out = page_rows
    for part in (empty_rows, user_rows, title_rows, doc_rows, other_rows):
        out = out.unionByName(part)
    return out


# DuckDB statements of what the jobs above return, over the input tables.
CATALOG_PAGE_ANSWERS_SQL = with_ctes(MESSAGES) + """,
ranked AS (SELECT *, row_number() OVER (ORDER BY movieId) AS rank FROM feed_movies),
reqs AS (
  SELECT request_id, CAST(greatest(coalesce(page, 1), 1) AS INTEGER) AS page,
         CAST(coalesce(size, 30) AS INTEGER) AS size
  FROM site_requests WHERE route = '/'
)
SELECT r.request_id, r.page, r.size, (SELECT count(*) FROM feed_movies) AS n_films,
       CAST(ceil((SELECT count(*) FROM feed_movies) / r.size) AS BIGINT) AS n_pages,
       m.movieId, m.rank, substring(m.title, 1, 20) AS card_title, m.release_date, m.url, m.genre
FROM reqs r JOIN ranked m
  ON r.size >= 1 AND m.rank BETWEEN (CAST(r.page AS BIGINT) - 1) * r.size + 1
                                 AND CAST(r.page AS BIGINT) * r.size"""

USER_LOOKUP_ANSWERS_SQL = with_ctes(MESSAGES) + """
SELECT r.request_id, r.user_id, u.userId IS NOT NULL AS found, u.age, u."function", u.gender,
       u.zipCode
FROM (SELECT request_id, coalesce(user_id, 1) AS user_id FROM site_requests
      WHERE route = '/recommend') r
LEFT JOIN feed_users u ON u.userId = r.user_id"""

DOCUMENT_ANSWERS_SQL = with_ctes(GENRES, TITLES, USERS, DOCUMENTS) + """,
numbered AS (SELECT *, row_number() OVER (ORDER BY pos) - 1 AS at FROM docs),
reqs AS (
  SELECT request_id, coalesce(doc_pos, 1) AS doc_pos FROM site_requests WHERE route = '/api/movie'
)
SELECT r.request_id, r.doc_pos, d.pos IS NOT NULL AS found, d.pos, d.movieId, d.userId, d.rating,
       d."timestamp"
FROM reqs r LEFT JOIN numbered d
  ON d.at = CASE WHEN r.doc_pos < 0 THEN r.doc_pos + (SELECT count(*) FROM docs) ELSE r.doc_pos END"""
