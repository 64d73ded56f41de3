"""Bulk lookups: title search, member and document lookups, term lookups.

Requests are DataFrames joined set-wise to the tables, never a loop of
single-row jobs. Title search builds a token index of the catalog
(token -> films) with ``explode``; every request joins it on a token.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.defaults import MISSING_DOC_POS, MISSING_USER_ID
from reelflow.defaults import TERM_LOOKUP_HITS as DEFAULT_HITS
from reelflow.functions.text import decimal_int, tokens, trim_ws
from reelflow.operators.ranking import number_rows
from reelflow.session import materialize

# Films of one token that are joined in one slice, and request ids whose equal requests are kept in one row.
SLICE_FILMS, REQUEST_BLOCK = 4096, 1 << 16


def title_index(movies: DataFrame) -> DataFrame:
    """(token, movieId, n_title_tokens): one row per distinct token of a title."""
    toks = movies.select("movieId", tokens(F.col("title")).alias("toks"))
    return toks.select("movieId", F.size("toks").cast("int").alias("n_title_tokens"),
                       F.explode(F.array_distinct("toks")).alias("token"))


def title_search(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Resolve each '/movie/' request by one-token term match.

    A request with exactly one token matches the films whose title has that
    token; the first hit has the fewest title tokens, then the lowest
    movieId. Films are summarised per token first (hit count and best film),
    so the request join is many-to-one whatever the token's popularity.
    Columns: request_id, n_hits, found, movieId.
    """
    per_token = (title_index(movies).groupBy("token")
                 .agg(F.count(F.lit(1)).alias("n_hits"),
                      F.min_by("movieId", F.struct("n_title_tokens", "movieId")).alias("hit")))
    reqs = (requests.where(F.col("route") == "/movie/")
            .select("request_id", tokens(F.col("title")).alias("rt")))
    one = reqs.withColumn("token", F.when(F.size("rt") == 1, F.col("rt")[0]))
    joined = one.join(per_token, "token", "left")
    n_hits = F.coalesce(F.col("n_hits"), F.lit(0)).cast("bigint")
    return joined.select("request_id", n_hits.alias("n_hits"), (n_hits > 0).alias("found"),
                         F.col("hit").alias("movieId"))


def title_search_all(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Every catalog film whose title holds all distinct tokens of a '/movie/' request.

    Requests with the same tokens are answered together. Candidates come from
    their rarest token only (any match must hold it) and are checked for the
    others where they are joined, slice by slice of a frequent token's films,
    so neither candidates nor answers are shuffled.
    Columns: request_id, movieId, n_title_tokens.
    """
    titles = movies.select("movieId", tokens(F.col("title")).alias("toks")).select(
        "movieId", F.size("toks").cast("int").alias("n_title_tokens"), F.array_distinct("toks").alias("ft"))
    index = titles.select("*", F.explode("ft").alias("token"))
    freq = index.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    reqs = (requests.where(F.col("route") == "/movie/")
            .select("request_id", F.array_sort(F.array_distinct(tokens(F.col("title")))).alias("rt"))
            .where(F.size("rt") > 0)
            .groupBy("rt", F.floor(F.col("request_id") / REQUEST_BLOCK).alias("block"))
            .agg(F.collect_list(F.struct("request_id")).alias("same")))
    rarest = (reqs.select("rt").distinct().select("rt", F.explode("rt").alias("token")).join(freq, "token", "left")
              .groupBy("rt").agg(F.min(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "token")).alias("least"))
              .select("rt", "least.*").where("df > 0"))
    slices = F.ceil(F.col("df") / SLICE_FILMS).cast("int")
    wanted = (reqs.join(rarest, "rt")
              .select("rt", "same", "token", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice")))
    films = (index.join(rarest.select("token", "df").distinct(), "token")
             .withColumn("slice", F.pmod(F.hash("movieId"), slices)))
    matches = wanted.hint("merge").join(films, ["token", "slice"]).where(F.size(F.array_except("rt", "ft")) == 0)
    return matches.select(F.inline("same"), "movieId", "n_title_tokens")


def first_hits(entries: DataFrame, wanted: DataFrame, keys: list[str], hits: int) -> DataFrame:
    """Up to ``hits`` entries for each value of ``keys`` in ``wanted``, numbered from 1.

    ``entries`` has msg_offset and the ``keys``. Only entries that are asked
    for are stored, once for both the count and the hits; a window group limit
    cuts a frequent value to ``hits`` rows per task before the shuffle.
    Columns: the keys, msg_offset, hit, n_matches.
    """
    asked = materialize(entries.join(wanted.select(*keys).distinct(), keys, "left_semi"), "lookup_matches")
    order = Window.partitionBy(*keys).orderBy("msg_offset")
    top = asked.withColumn("hit", F.row_number().over(order)).where(F.col("hit") <= hits)
    return top.join(asked.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_matches")), keys)


def lookup_terms(requests: DataFrame, documents: DataFrame, column: str = "userId", term: str = "user_id",
                 hits: int = DEFAULT_HITS) -> DataFrame:
    """Up to ``hits`` documents per '/recommend' request, those whose ``column`` equals its ``term``.

    Columns: request_id, msg_offset, n_matches.
    """
    reqs = (requests.where((F.col("route") == "/recommend") & F.col(term).isNotNull())
            .select("request_id", F.col(term).alias(column)))
    found = first_hits(documents.select("msg_offset", column), reqs, [column], hits)
    return reqs.join(found, column).select("request_id", "msg_offset", "n_matches")


NUMBER_FIELDS = ("movieId", "userId", "age")
WORD_FIELDS = ("title", "function", "gender", "zipCode")


def term_entries(documents: DataFrame, table_name: str) -> DataFrame:
    """Every term that finds a document: (table_name, msg_offset, field, key).

    Numbers are found by their value, genres by their exact name, other texts
    by each of their tokens.
    """
    keys = {name: F.array(F.col(name).cast("string")) for name in NUMBER_FIELDS if name in documents.columns}
    keys |= {name: F.array_distinct(tokens(F.col(name))) for name in WORD_FIELDS if name in documents.columns}
    if "genre" in documents.columns:
        keys["genre"] = F.coalesce(F.array_distinct("genre"), F.array().cast("array<string>"))
    fields = F.array(*(F.struct(F.lit(name).alias("field"), key.alias("keys")) for name, key in keys.items()))
    return (documents.select("msg_offset", F.inline(fields))
            .select(F.lit(table_name).alias("table_name"), "msg_offset", "field", F.explode("keys").alias("key"))
            .where(F.col("key").isNotNull()))


def lookup_documents(lookups: DataFrame, tables: dict[str, DataFrame], hits: int = DEFAULT_HITS) -> DataFrame:
    """Up to ``hits`` documents for each of ``lookups`` (lookup_id, table_name, field, term).

    ``tables`` are the documents by table name. A lookup that finds nothing
    gives one row with hit 0. Columns: lookup_id, hit, n_matches, msg_offset.
    """
    field, term, words = F.col("field"), F.col("term"), tokens(F.col("term"))
    key = (F.when(field.isin(*NUMBER_FIELDS), decimal_int(trim_ws(term)).cast("string"))
           .when(field.isin(*WORD_FIELDS), F.when(F.size(words) == 1, F.get(words, F.lit(0))))
           .otherwise(term))
    wanted = lookups.select("lookup_id", "table_name", "field", key.alias("key"))
    entries = reduce(DataFrame.union, (term_entries(documents, name) for name, documents in tables.items()))
    keys = ["table_name", "field", "key"]
    found = first_hits(entries, wanted, keys, hits)
    return wanted.join(found, keys, "left").select(
        "lookup_id", F.coalesce("hit", F.lit(0)).alias("hit"),
        F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"), "msg_offset")


def lookup_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Answer every '/recommend' request with the member record, or not found.

    A null user_id means 1. Columns: request_id, user_id, found, age,
    function, gender, zipCode.
    """
    reqs = (requests.where(F.col("route") == "/recommend")
            .select("request_id", F.coalesce(F.col("user_id"), F.lit(MISSING_USER_ID))
                    .cast("bigint").alias("user_id")))
    found = users.select(F.col("userId").cast("bigint").alias("user_id"), F.lit(True).alias("_hit"),
                         "age", "function", "gender", "zipCode")
    joined = reqs.join(found, "user_id", "left")
    return joined.select("request_id", "user_id",
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
                         "age", "function", "gender", "zipCode")


def documents_by_position(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Answer every '/api/movie' request with the document at a 0-based position.

    Documents are numbered 0, 1, ... in pos order; a null doc_pos means 1;
    a negative position p means n + p. Columns: request_id, doc_pos, found,
    pos, movieId, userId, rating, timestamp.
    """
    numbered = number_rows(documents.select("pos", "movieId", "userId", "rating", "timestamp"),
                           "pos", name="_at", start=0)
    n = documents.agg(F.count(F.lit(1))).scalar()
    reqs = (requests.where(F.col("route") == "/api/movie")
            .select("request_id", F.coalesce(F.col("doc_pos"), F.lit(MISSING_DOC_POS)).alias("doc_pos"))
            .withColumn("_at", F.when(F.col("doc_pos") < 0, F.col("doc_pos") + n)
                        .otherwise(F.col("doc_pos"))))
    joined = reqs.join(numbered, "_at", "left")
    return joined.select("request_id", "doc_pos", F.col("pos").isNotNull().alias("found"),
                         "pos", "movieId", "userId", "rating", "timestamp")


def raters_per_movie(documents: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` distinct members per film, with the film's distinct rater count.

    Pairs are made distinct first (partial aggregation), then cut to ``n``
    per film with a window group limit. Columns: movieId, userId, n_raters.
    """
    pairs = documents.select("movieId", "userId").distinct()
    counts = pairs.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_raters"))
    per_film = Window.partitionBy("movieId").orderBy("userId")
    chosen = (pairs.withColumn("_r", F.row_number().over(per_film))
              .where(F.col("_r") <= n).drop("_r"))
    return chosen.join(counts, "movieId", "inner").select("movieId", "userId", "n_raters")
