"""Quality scores: held-out accuracy, shrinkage and odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelflow.llm.quality import score_quality, site_priors


def texts(n, seed=5):
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 8))) for _ in range(60)]
        good = i % 4 > 0
        yield i, " ".join(words) + "." if good else "!! ".join(w.upper() for w in words), f"site{i % 3}", int(good)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = list(texts(400))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(1000, None, None), (1001, "", "a/b"), (1002, "word " * 50000, "a/c")],
                                 "doc_id long, text string, source string").withColumn("p", F.lit("kept"))
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] < 200] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    scored = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(scored) == 403 and scored[0].p == "kept"
    right = sum((scored[i].quality_score > 0.5) == bool(good) for i, _, _, good in rows if i >= 200)
    assert right >= 196
    assert all(0 <= r.quality_score <= 1 for r in scored.values())


def test_sparse_sites_shrink_toward_the_overall_mean(spark):
    rows = [("good", "", 0.9)] * 500 + [("bad", "", 0.2)] * 500 + [("new", "", 0.0)]
    sites, overall = site_priors(spark.createDataFrame(rows, "host string, path string, p double"))
    means = {r.host: r.path_mean for r in sites.collect()}
    assert means["bad"] < 0.25 and means["good"] > 0.85 and 0.0 < means["new"] < overall


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert abs(score_quality(docs, labels).first().quality_evidence - 0.5) < 1e-9
    assert score_quality(docs.limit(0), labels).count() == 0
