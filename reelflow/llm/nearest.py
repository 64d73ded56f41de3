"""Exact nearest vectors by inner product with a dual-tree search.

Queries and data are dealt into blocks; every pair of a query block and a data
block is one group, in which both sides get a cover tree. A pair of nodes is
skipped when the largest inner product that their covering radii allow is below
the worst k-th score of the node's queries. The best of each block pair are
then merged per query. Groups have a bounded size, so work grows with the
number of groups only.

Defined results for odd input: null vectors and vectors with null or non-finite
components take no part; equal scores go to the smaller id; copies of one
vector beyond the k + 1 smallest ids can never be among the best and are left
out before the search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import materialize

#: Vectors of a data block and of a query block.
DATA_BLOCK, QUERY_BLOCK = 8192, 2048
#: Vectors of a leaf, which are compared in one matrix product, and children of a node.
LEAF, FAN_OUT = 1024, 16
SCALE = 64


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``vector`` as whole numbers floor(scale * x); null if a component is missing or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


@dataclass
class Node:
    """Vectors ``rows`` within ``radius`` of ``centre``; a leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"]


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Tree of covering balls: the centres of a node's children are far apart from each other."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(axis=0)
    away = np.linalg.norm(own - centre, axis=1)
    node = Node(rows, centre, float(away.max(initial=0.0)), [])
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest = np.full(len(rows), np.inf)
    member = np.zeros(len(rows), dtype=int)
    pick = int(away.argmax())
    for child in range(FAN_OUT):
        distance = np.linalg.norm(own - own[pick], axis=1)
        closer = distance < nearest
        member[closer], nearest[closer] = child, distance[closer]
        pick = int(nearest.argmax())
        if nearest[pick] == 0:
            break
    node.children = [cover_tree(vectors, rows[member == c]) for c in np.unique(member)]
    return node


def highest_product(a: Node, b: Node) -> float:
    """No inner product between vectors of the two nodes exceeds this."""
    norm = np.linalg.norm
    return float(a.centre @ b.centre + a.radius * norm(b.centre) + b.radius * norm(a.centre) + a.radius * b.radius)


class DualSearch:
    """The ``k`` best data rows of every query row, found node pair by node pair."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.data_ids, self.k = queries, query_ids, data, data_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(queries) and len(data):
            self.visit(cover_tree(queries), cover_tree(data))

    def visit(self, query: Node, data: Node) -> None:
        pairs = [(query, data)]
        while pairs:
            query, data = pairs.pop()
            margin = 1e-9 * (1 + abs(highest := highest_product(query, data)))
            if highest + margin < self.scores[query.rows, -1].min():
                continue
            if not query.children and not data.children:
                self.compare(query.rows, data.rows)
                continue
            split_query = query.children and (not data.children or len(query.rows) > len(data.rows))
            below = [(q, data) for q in query.children] if split_query else [(query, d) for d in data.children]
            pairs += sorted(below, key=lambda pair: highest_product(*pair))

    def compare(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        found = self.queries[query_rows] @ self.data[data_rows].T
        ids = np.broadcast_to(self.data_ids[data_rows], found.shape)
        found = np.where(ids == self.query_ids[query_rows][:, None], -np.inf, found)
        better = found >= np.maximum(self.scores[query_rows, -1], np.finfo(float).min)[:, None]
        hits = better.sum(axis=1)
        if not hits.any():
            return
        # The hits of each row, moved to its start; only they are sorted with the row's earlier best.
        row, column = np.nonzero(better)
        place = np.arange(len(row)) - np.repeat(np.cumsum(hits) - hits, hits)
        scores = np.full((len(query_rows), self.k + hits.max()), -np.inf)
        ids = np.full(scores.shape, np.iinfo(np.int64).max)
        scores[:, :self.k], ids[:, :self.k] = self.scores[query_rows], self.ids[query_rows]
        scores[row, self.k + place], ids[row, self.k + place] = found[row, column], self.data_ids[data_rows[column]]
        changed = hits > 0
        rows, scores, ids = query_rows[changed], scores[changed], ids[changed]
        order = np.lexsort((ids, -scores), axis=-1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)


def search_block(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of one data block for each query of one query block."""
    stack = lambda frame: np.stack(frame["vector"].to_numpy()) if len(frame) else np.empty((0, 0))
    ids = lambda frame: frame["vec_id"].to_numpy(dtype=np.int64)
    found = DualSearch(stack(queries), ids(queries), stack(data), ids(data), k)
    hit = np.isfinite(found.scores)
    return pd.DataFrame({"query_id": np.repeat(ids(queries), hit.sum(axis=1)), "vec_id": found.ids[hit],
                         "score": found.scores[hit].astype(np.int64)})


def nearest_by_product(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query: (query_id, rank, vec_id, score).

    Both tables have vec_id and vector (whole numbers as doubles, equal
    lengths). A query's own id is no candidate.
    """
    data = data.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select("vec_id", "vector")
    queries = queries.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select("vec_id", "vector")
    copies = Window.partitionBy("vector").orderBy("vec_id")
    data = materialize(data.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"),
                       "nearest_data")
    queries = materialize(queries, "nearest_queries")
    data_blocks = math.ceil(data.count() / DATA_BLOCK) or 1
    query_blocks = math.ceil(queries.count() / QUERY_BLOCK) or 1
    dealt = lambda frame, name, blocks, other, others: (
        frame.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))
    pairs = (dealt(queries, "query_block", query_blocks, "data_block", data_blocks)
             .groupBy("query_block", "data_block")
             .cogroup(dealt(data, "data_block", data_blocks, "query_block", query_blocks)
                      .groupBy("query_block", "data_block")))
    found = pairs.applyInPandas(lambda q, d: search_block(q, d, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
