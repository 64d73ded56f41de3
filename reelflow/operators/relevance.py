"""Title search for the site's search box: by relevance, and with typing errors forgiven.

Requests with the same words are answered once and the answers handed back to
every one of them. A frequent word's films are spread over slices, so that no
task holds all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.text import tokens
from reelflow.operators.shared_keys import keyed_rows, shared_keys
from reelflow.session import materialize

HITS = 10

# Films of one word that are joined in one slice.
SLICE_FILMS = 4096

# Requests and films that are compared in one task, about.
GROUP_QUERIES, BLOCK_FILMS = 1 << 12, 1 << 15

RELEVANT = pa.schema([("query", pa.int64()), ("movieId", pa.int32()), ("score", pa.float64()), ("n", pa.int64())])

# Requests with the same words that are kept in one row, about.
REQUESTS_IN_ROW = 1 << 16

# A word's weight levels off with its repeats (1.2), more slowly in a title longer than average (0.75).
REPEATS, LENGTH_SHARE = 1.2, 0.75


def _worded_requests(requests: DataFrame) -> DataFrame:
    """request_id and its distinct words in alphabetical order, of '/movie/' requests with a word."""
    return (requests.where(F.col("route") == "/movie/")
            .select("request_id", F.array_sort(F.array_distinct(tokens(F.col("title")))).alias("words"))
            .where(F.size("words") > 0))


def _most_relevant(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` most relevant films of one block for each of a group of queries, and on one row its number of hits."""
    def best(queries: pa.Table, films: pa.Table) -> pa.Table:
        films = films.sort_by("movieId")
        width = films.num_rows
        found = [RELEVANT.empty_table()]
        for start, common, parts in shared_keys(keyed_rows(queries, "keys"), keyed_rows(films, "keys", "parts")):
            # One number for score and film, so that the greatest are the best and then the first films.
            score = (parts.astype("int64") + 500_000) // 1_000_000
            order = np.where(common > 0, score * width + np.arange(width - 1, -1, -1), -1)
            top = -np.sort(-np.partition(order, max(width - k, 0), axis=1)[:, max(width - k, 0):], axis=1)
            query, place = np.nonzero(top >= 0)
            top = top[query, place]
            found.append(pa.table([queries["query"].to_numpy()[query + start],
                                   films["movieId"].to_numpy()[width - 1 - top % width], top // width / 1e6,
                                   np.where(place == 0, np.count_nonzero(common, axis=1)[query], 0)], schema=RELEVANT))
        return pa.concat_tables(found)
    return best


def search_by_relevance(requests: DataFrame, movies: DataFrame, k: int = HITS) -> DataFrame:
    """The ``k`` most relevant films for each '/movie/' request.

    A film scores for each word that it shares with the request: more for a
    rare word, for a repeated one and in a short title. The terms are added as
    decimals, so the order in which they arrive doesn't change a score. Groups
    of requests meet blocks of films, which hand on ``k`` films each.
    Columns: request_id, rank, movieId, score, n_hits.
    """
    titles = movies.select("movieId", tokens(F.col("title")).alias("words")).where(F.size("words") > 0)
    n_films = titles.agg(F.count(F.lit(1))).scalar()
    mean_length = titles.agg(F.avg(F.size("words"))).scalar()
    index = (titles.select("movieId", F.size("words").alias("length"), F.explode("words").alias("word"))
             .groupBy("word", "movieId", "length").agg(F.count(F.lit(1)).alias("f")))
    asked = _worded_requests(requests)
    queries = materialize(asked.select("words").distinct().withColumn("query", F.monotonically_increasing_id()), "title_queries")
    each = queries.select("query", F.explode("words").alias("word"))
    films_of = materialize(index.join(each.select("word").distinct(), "word", "left_semi")
                           .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                           .withColumn("key", F.monotonically_increasing_id()), "title_words")
    rarity = F.log(1 + (n_films - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damping = F.col("f") + REPEATS * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean_length)
    part = (rarity * F.col("f") / damping).cast("decimal(20,12)") * F.lit(Decimal(10**12))
    lists = lambda *names: [F.col(f"found.{name}").alias(f"{name}s") for name in names]
    weighed = materialize(index.join(films_of, "word").select("movieId", "key", part.cast("long").alias("part"))
                          .groupBy("movieId").agg(F.collect_list(F.struct("key", "part")).alias("found"))
                          .select("movieId", *lists("key", "part")), "title_weights")
    wanted = (each.join(films_of, "word").groupBy("query").agg(F.collect_list(F.struct("key")).alias("found"))
              .select("query", *lists("key")))
    groups, blocks = queries.count() // GROUP_QUERIES + 1, weighed.count() // BLOCK_FILMS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = wanted.select("*", F.pmod(F.hash("query"), F.lit(groups)).alias("group"), every(blocks).alias("block"))
    films = weighed.select("*", every(groups).alias("group"), F.pmod(F.hash("movieId"), F.lit(blocks)).alias("block"))
    hits = (asking.groupBy("group", "block").cogroup(films.groupBy("group", "block"))
            .applyInArrow(_most_relevant(k), "query bigint, movieId int, score double, n bigint"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "movieId")
    top = (hits.withColumns({"rank": F.row_number().over(best), "n_hits": F.sum("n").over(Window.partitionBy("query"))})
           .where(F.col("rank") <= k).join(queries, "query"))
    return asked.join(top, "words").select("request_id", "rank", "movieId", "score", "n_hits")


# Words that start alike are compared; a word is cut to so many characters before letters are left out.
PREFIX = 8


def allowed_edits(word: Column) -> Column:
    """Typing errors forgiven in a word: none in one of up to 2 characters, one up to 5, else two."""
    length = F.char_length(word)
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(2)


def _without_one(words: Column) -> Column:
    """Each of ``words`` and all texts that leaving out one of its characters gives."""
    shorter = F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(w), F.lit(1))),
        lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.char_length(w)))))
    return F.array_distinct(F.concat(words, F.flatten(shorter)))


def left_out(word: Column, edits: int) -> Column:
    """The word's start with up to ``edits`` characters left out.

    Two words within that many edits of each other share one of these texts:
    what both keep is the same, and neither has more than ``edits`` others
    among its first characters.
    """
    texts = F.array(F.substring(word, 1, PREFIX))
    for _ in range(edits):
        texts = _without_one(texts)
    return texts


def _swapped(word: Column) -> Column:
    """The texts that swapping two neighbouring characters gives."""
    places = F.when(F.char_length(word) > 1, F.sequence(F.lit(1), F.char_length(word) - 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.lit(1)), F.substring(word, i, F.lit(1)),
        F.substring(word, i + 2, F.char_length(word))))


def edits_between(a: Column, b: Column) -> Column:
    """Least number of successive edits from ``a`` to ``b`` if it is at most 2, else null.

    An edit inserts, deletes or replaces a character or swaps two neighbours.
    Two edits with a swap among them are a swap of either word and one edit more.
    """
    plain = F.levenshtein(a, b)
    one_swap = F.array_contains(_swapped(a), b)
    swap_and_edit = (F.exists(_swapped(a), lambda s: (F.levenshtein(s, b) <= 1) | F.array_contains(_swapped(b), s))
                     | F.exists(_swapped(b), lambda s: F.levenshtein(a, s) <= 1))
    return (F.when(plain <= 1, plain).when((plain == 2) & one_swap, 1).when(plain == 2, 2)
            .when((plain <= 4) & swap_and_edit, 2))


def similar_words(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of an asked and a known word within the edits allowed for the asked one.

    Both tables hold distinct words in ``word``. Only words that share a text
    with letters left out are compared. Columns: word, fits, edits.
    """
    keys = F.when(allowed_edits(F.col("word")) == 0, F.array("word")).when(
        allowed_edits(F.col("word")) == 1, left_out(F.col("word"), 1)).otherwise(left_out(F.col("word"), 2))
    left = asked.select("word", F.explode(keys).alias("key"))
    right = known.select(F.col("word").alias("fits"), F.explode(left_out(F.col("word"), 2)).alias("key"))
    near = F.abs(F.char_length("word") - F.char_length("fits")) <= allowed_edits(F.col("word"))
    pairs = left.join(right, "key").where(near).select("word", "fits").distinct()
    return (pairs.withColumn("edits", edits_between(F.col("word"), F.col("fits")))
            .where(F.col("edits") <= allowed_edits(F.col("word"))))


def search_despite_typos(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Every film whose title has all words of a '/movie/' request, typing errors forgiven.

    Candidates come from the request's rarest word. Each film brings all asked
    words that it fits, so the other words are checked where candidates are
    joined, and neither candidates nor answers are shuffled.
    Columns: request_id, movieId, edits.
    """
    index = movies.select("movieId", F.explode(F.array_distinct(tokens(F.col("title")))).alias("fits"))
    single = _worded_requests(requests)
    rows = F.ceil(F.count(F.lit(1)) / REQUESTS_IN_ROW).cast("int")
    asked = materialize(single.join(single.groupBy("words").agg(rows.alias("rows")), "words")
                        .groupBy("words", F.pmod(F.hash("request_id"), "rows").alias("row"))
                        .agg(F.collect_list(F.struct("request_id")).alias("same")), "title_queries")
    words = asked.select(F.explode("words").alias("word")).distinct()
    fitting = similar_words(words, index.select(F.col("fits").alias("word")).distinct())
    films = materialize(fitting.join(index, "fits").groupBy("word", "movieId").agg(F.min("edits").alias("edits")),
                        "films_by_word")
    each = asked.select("words").distinct().select("words", F.explode("words").alias("word"))
    rarest = (each.join(films.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word", "left").groupBy("words")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("least"))
              .select("words", "least.*").where("n > 0"))
    slices = F.ceil(F.col("n") / SLICE_FILMS).cast("int")
    wanted = (asked.join(rarest, "words")
              .select("words", "same", "word", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice")))
    held = films.groupBy("movieId").agg(F.map_from_entries(F.collect_list(F.struct("word", "edits"))).alias("held"))
    candidates = (films.select("word", "movieId").join(rarest.select("word", "n").distinct(), "word")
                  .select("word", "movieId", F.pmod(F.hash("movieId"), slices).alias("slice")).join(held, "movieId"))
    # Null if the film lacks a word.
    edits = F.aggregate("words", F.lit(0), lambda total, word: total + F.try_element_at("held", word))
    matches = (wanted.hint("merge").join(candidates, ["word", "slice"])
               .select("same", "movieId", edits.alias("edits")).where(F.col("edits").isNotNull()))
    return matches.select(F.inline("same"), "movieId", "edits")
