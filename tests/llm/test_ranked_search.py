"""Ranked search against scores computed one by one, on texts made up for the test and on the odd tables."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import pytest

from conftest import data_dir
from reelflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(documents, queries, k):
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    rows = set()
    for item_id, text in queries:
        weights = {t: floor(1000 * log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in set(terms(text))}
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n // total
            scores.append((-sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if t in c), doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score}
    return rows


@pytest.mark.parametrize("pass_terms,bucket", [(20_000, 256), (300, 3)])
def test_equals_plain_scores(spark, monkeypatch, pass_terms, bucket):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(ranked_search, "BUCKET", bucket)
    root = data_dir("odd")
    documents = spark.read.parquet(f"{root}/documents.parquet").repartition(5).select("doc_id", "text", "lang")
    queries = spark.read.parquet(f"{root}/benchmark.parquet").where("item_id IS NOT NULL").dropDuplicates(["item_id"]).cache()
    got = [tuple(r) for r in ranked_search.rank_documents(documents, queries, 20).collect()]
    # Among documents that share an id, the order of equal scores is free and the rows are the same.
    assert len(got) == len(set(got))
    assert set(got) == plain([(r.doc_id, r.text) for r in documents.collect()], [(r.item_id, r.text) for r in queries.collect()], 20)


def test_odd_texts(spark):
    documents = [(3, "Été AB-c 12"), (1, "été ab c 12"), (2, None), (4, ""), (5, "@[`{"), (6, "x " * 30_000 + "ab"), (7, "other words")]
    queries = [("a", "AB, 12!"), ("b", None), ("c", "unseen"), ("d", "")]
    docs = spark.createDataFrame(documents, "doc_id bigint, text string")
    asked = spark.createDataFrame(queries, "item_id string, text string")
    got = {tuple(r) for r in ranked_search.rank_documents(docs, asked).collect()}
    assert got == plain(documents, queries, 50) and [r[2] for r in sorted(got)] == [1, 3, 6]
    assert ranked_search.rank_documents(docs.limit(0), asked).isEmpty()
    assert ranked_search.rank_documents(docs, asked.limit(0)).isEmpty()
