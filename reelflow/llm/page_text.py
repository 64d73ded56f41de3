"""The main text of web pages, without menus, adverts, notices, forms and comments.

Boosted trees judge every block of a page by its tag, the names it carries,
its text and links, and its siblings. The blocks kept are then chosen together:
a block is kept only inside a kept one, and a doubtful one goes with what it
holds. The trees are learned from ``SAMPLE_PAGES`` made-up pages, whatever the
input's size.

A null or empty page, or one without main text, gives an empty text. Repeated
rows keep a row each, and only the columns named are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.page_tree import PageTree
from reelflow.llm.sample_pages import sample_page

SAMPLE_PAGES = 1000
TREES, DEPTH = 16, 5

# Blocks that are judged at once.
BATCH_BLOCKS = 20_000

# No block outweighs more than a few others.
MOST_SURE = 4.0

# What it costs to cut a block out of a kept one, so that a lone doubtful line stays with its neighbours.
CUT = 1.0


def marked_blocks(tree: PageTree) -> list[int]:
    """1 for each block that is main text or holds some, by the marks of the page."""
    inside = []
    for parent, mark in zip(tree.parents, tree.marks):
        inside.append(int(mark) if mark is not None else inside[parent] if parent >= 0 else 0)
    for block in range(len(inside) - 1, 0, -1):
        inside[tree.parents[block]] |= inside[block]
    return inside


def learn_trees(spark: SparkSession, n_pages: int = SAMPLE_PAGES, seed: int = 7) -> GBTClassificationModel:
    """Boosted trees that tell the blocks of main text from the others."""
    rng, rows = Random(seed), []
    for _ in range(n_pages):
        tree = PageTree(sample_page(rng))
        rows += [([float(x) for x in figures], float(label)) for figures, label in zip(tree.figures(), marked_blocks(tree))]
    blocks = spark.createDataFrame(rows, "figures array<double>, label double").select(array_to_vector("figures").alias("features"), "label")
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(blocks)


class Trees:
    """The trees of a model as arrays, to judge many blocks at once."""

    def __init__(self, model: GBTClassificationModel):
        self.weights, self.nodes, self.roots = model.treeWeights, [], []
        for tree in model.trees:
            lines = iter(re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", tree.toDebugString))
            self.roots.append(self._read(lines))
        self.feature, self.limit, self.low, self.high, self.value = (np.array(column) for column in zip(*self.nodes))

    def _read(self, lines: Iterator[tuple[str, str, str]]) -> int:
        feature, limit, value = next(lines)
        place = len(self.nodes)
        self.nodes.append((0, 0.0, place, place, float(value or 0)))
        if not value:
            low, high = self._read(lines), self._read(lines)
            self.nodes[place] = (int(feature), float(limit), low, high, 0.0)
        return place

    def judge(self, figures: np.ndarray) -> np.ndarray:
        """How sure each row is main text: above 0 if it likely is."""
        rows, total = np.arange(len(figures)), np.zeros(len(figures))
        for root, weight in zip(self.roots, self.weights):
            at = np.full(len(figures), root)
            for _ in range(DEPTH):
                at = np.where(figures[rows, self.feature[at]] <= self.limit[at], self.low[at], self.high[at])
            total += weight * self.value[at]
        return np.clip(2 * total, -MOST_SURE, MOST_SURE)


def kept_blocks(parents: list[int], sure: Iterable[float]) -> list[bool]:
    """The choice of blocks with the highest sum, cuts paid, in which every kept block's parent is kept too."""
    gain = list(sure)
    for block in range(len(parents) - 1, 0, -1):
        gain[parents[block]] += max(gain[block], -CUT)
    kept = [True]
    for block in range(1, len(parents)):
        kept.append(kept[parents[block]] and gain[block] > -CUT)
    return kept


def main_text(tree: PageTree, kept: list[bool]) -> str:
    """The text of the kept blocks: white space as one space, runs of text apart by an empty line."""
    runs: dict[int, list[str]] = {}
    for block, run, _, text in tree.pieces:
        if kept[block]:
            runs.setdefault(run, []).append(text)
    return "\n\n".join(filter(None, (" ".join("".join(texts).split()) for texts in runs.values())))


def extract_texts(pages: DataFrame, trees: Trees) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``. Columns: page_id, url, text."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []

        def judged() -> pa.RecordBatch:
            sure = trees.judge(np.array([row for _, _, _, figures in waiting for row in figures]))
            texts, start = [], 0
            for _, _, tree, figures in waiting:
                texts.append(main_text(tree, kept_blocks(tree.parents, sure[start:start + len(figures)].tolist())))
                start += len(figures)
            return pa.RecordBatch.from_arrays([pa.array([w[0] for w in waiting], pa.int64()), pa.array([w[1] for w in waiting], pa.string()),
                                               pa.array(texts, pa.string())], schema=schema)

        size = 0
        for batch in batches:
            for page_id, url, html in zip(*batch.columns):
                tree = PageTree(html.as_py() or "")
                waiting.append((page_id.as_py(), url.as_py(), tree, tree.figures()))
                size += len(tree.tags)
                if size >= BATCH_BLOCKS:
                    yield judged()
                    waiting, size = [], 0
        if waiting:
            yield judged()

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")
