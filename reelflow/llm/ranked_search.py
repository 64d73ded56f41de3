"""The highest-scoring documents for each text of a query set, found exactly.

A document is a vector of impacts, one for each of its terms, and a query a
vector of term weights; the score is their product. Documents are looked at in
order of their vector's length, in buckets. A bucket can't hold a result if its
longest vector times the query's length stays below the worst score kept so
far; within a bucket, the impacts of a query's heaviest terms bound each
document's score. Those left are scored in full, in integers.

Null and empty texts have no terms and are no results. A null id is kept like
any other. Extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelflow.session import materialize

HITS = 50

# Terms of the queries that are searched together, about. More queries are searched in further passes.
PASS_TERMS = 20_000

# Most vectors in a bucket, most numbers in its matrix, and the heaviest terms of a query that bound scores inside it.
BUCKET, BUCKET_CELLS, FOCUS = 256, 1 << 22, 8

# ASCII letters in lower case, digits as they are, every other ASCII character a space.
_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased, of a UTF-8 text."""
    return text.translate(_TERMS).split() if text else []


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query; queries of one id count as one. Columns: item_id, term."""
    kind = queries.schema["item_id"].dataType
    schema = pa.schema([("item_id", to_arrow_type(kind)), ("term", pa.binary())])

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = list(set(terms(text)))
                yield pa.RecordBatch.from_pydict({"item_id": [item_id] * len(found), "term": found}, schema)

    return (queries.select("item_id", F.col("text").cast("binary"))
            .mapInArrow(split, f"item_id {kind.simpleString()}, term binary").distinct())


VECTORS = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("places", pa.list_(pa.int32())),
                     ("counts", pa.list_(pa.int64()))])


def count_terms(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """How often each document has each term of ``vocabulary``, for documents with a term.

    Columns: doc_id, n_terms (all of them), places (in the vocabulary), counts.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place_of = {term: place for place, term in enumerate(vocabulary)}
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET):
                rows = []
                for doc_id, text in zip(*(column.to_pylist() for column in batch.slice(start, BUCKET).columns)):
                    if found := terms(text):
                        counts = Counter(map(place_of.get, found))
                        counts.pop(None, None)
                        rows.append((doc_id, len(found), list(counts), list(counts.values())))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [()] * 4, VECTORS.types)], schema=VECTORS)

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        count, "doc_id bigint, n_terms bigint, places array<int>, counts array<bigint>")


def impacts(vectors: DataFrame, n_documents: int, n_terms: int) -> DataFrame:
    """The impact of each counted term, and the length of the vector of impacts.

    An impact levels off as a term is repeated, more slowly in a document of
    more than average length. All divisions are of integers, rounded down.
    """
    share = F.expr(f"50 + (50 * n_terms * {n_documents}L) div {max(n_terms, 1)}L")
    return (vectors.withColumn("share", share)
            .withColumn("impacts", F.expr("transform(counts, c -> (1000000000L * c) div (1000L * c + 20 * share))"))
            .withColumn("length", F.expr("sqrt(aggregate(impacts, 0D, (sum, i) -> sum + double(i) * i))"))
            .select("doc_id", "places", "impacts", "length"))


def weight(n_with_term: int, n_documents: int) -> int:
    """Integer weight of a term found in so many documents: the rarer, the heavier."""
    return floor(1000 * log((2 * n_documents + 2) / (2 * n_with_term + 1)))


class BestDocuments:
    """The ``k`` best documents found so far for one query, by score and then by id."""

    def __init__(self, places: np.ndarray, weights: np.ndarray, k: int):
        order = np.argsort(-weights, kind="stable")
        self.places, self.weights, self.k = places[order], weights[order], k
        self.length, self.light = (float(np.sqrt((w.astype("float64") ** 2).sum())) for w in (self.weights, self.weights[FOCUS:]))
        self.scores = self.doc_ids = np.empty(0, "int64")
        self.least = 1

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, matrix: np.ndarray) -> None:
        """Look at a bucket: ids, vector lengths in falling order, and impacts by term.

        Bounds are raised a little, as they are computed in floating point.
        """
        if self.length * lengths[0] * ROUNDING < self.least:
            return
        heavy = matrix[:, self.places[:FOCUS]].astype("float64")
        rest = np.sqrt(np.maximum(lengths ** 2 * ROUNDING - (heavy ** 2).sum(axis=1), 0))
        left = np.flatnonzero((heavy @ self.weights[:FOCUS] + rest * self.light) * ROUNDING >= self.least)
        scores = matrix[left[:, None], self.places] @ self.weights
        good = scores >= self.least
        scores, doc_ids = np.append(self.scores, scores[good]), np.append(self.doc_ids, doc_ids[left[good]])
        order = np.lexsort((doc_ids, -scores))[:self.k]
        self.scores, self.doc_ids = scores[order], doc_ids[order]
        if len(order) == self.k:
            self.least = self.scores[-1]


ROUNDING = 1 + 1e-9
FOUND = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _search(vectors: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], width: int, k: int) -> DataFrame:
    """The ``k`` best documents of each partition for each query: query, doc_id, score."""
    size = min(BUCKET, max(1, BUCKET_CELLS // max(width, 1)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestDocuments(*query, k) for query in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                doc_ids, places, impacts, lengths = batch.slice(start, size).columns
                matrix = np.zeros((len(doc_ids), width), "int64")
                rows = np.repeat(np.arange(len(doc_ids)), places.value_lengths().to_numpy())
                matrix[rows, places.flatten().to_numpy()] = impacts.flatten().to_numpy()
                for query in best:
                    query.add(doc_ids.to_numpy(), lengths.to_numpy(), matrix)
        for number, query in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(query.scores), pa.int32()), pa.array(query.doc_ids),
                                              pa.array(query.scores)], schema=FOUND)

    return (vectors.select(F.coalesce("doc_id", F.lit(NO_ID)), "places", "impacts", "length").where("length > 0")
            .sortWithinPartitions(F.desc("length")).mapInArrow(search, "query int, doc_id bigint, score bigint"))


# Stands for a null id while vectors are searched.
NO_ID = -2 ** 63


def _search_pass(documents: DataFrame, asked: list, k: int, item_type: str) -> DataFrame:
    """``rank_documents`` for the queries whose (item_id, term) rows are ``asked``."""
    spark = documents.sparkSession
    vocabulary = sorted({bytes(row.term) for row in asked})
    counted = materialize(count_terms(documents, vocabulary), "term_counts")
    n_documents, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    found_in = dict(counted.select(F.explode("places").alias("place")).groupBy("place").count().collect())
    place_of = {term: place for place, term in enumerate(vocabulary)}
    queries = {}
    for row in asked:
        place = place_of[bytes(row.term)]
        heavy = weight(found_in.get(place, 0), n_documents)
        if heavy > 0:
            queries.setdefault(row.item_id, []).append((place, heavy))
    vectors = impacts(counted, n_documents, n_terms)
    found = _search(vectors, [tuple(np.array(query, "int64").T) for query in queries.values()], len(vocabulary), k)
    items = spark.createDataFrame(list(enumerate(queries)), f"query int, item_id {item_type}")
    return found.join(items, "query").select("item_id", "doc_id", "score")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = HITS) -> DataFrame:
    """The ``k`` highest-scoring of all ``documents`` (doc_id, text) for each of ``queries`` (item_id, text).

    Only scores above 0 count; equal scores go by ascending doc_id. Each
    partition keeps its own best, and the best of those are the result.
    Columns: item_id, rank, doc_id, score.
    """
    asked = materialize(query_terms(queries), "query_terms")
    passes = asked.count() // PASS_TERMS + 1
    item_type = asked.schema["item_id"].dataType.simpleString()
    share = lambda number: asked.where(F.pmod(F.hash("item_id"), F.lit(passes)) == number).collect()
    found = reduce(DataFrame.union, (_search_pass(documents, share(number), k, item_type) for number in range(passes)))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
