"""Signatures, components and duplicate classes. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from reelflow.llm.components import connected_components
from reelflow.llm.near_duplicates import dart_signature, duplicate_classes, missed_pairs, shingles, sketch


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    a = rng.uniform(0.2, 3, 300)
    b = np.where(rng.random(300) < 0.3, a * 2, a)
    size = 2048
    share = (dart_signature(elements, a, size) == dart_signature(elements, b, size)).mean()
    assert abs(share - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7), (200, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def classes_by_brute_force(docs):
    sets = {i: (text or "", set(shingles(text).tolist())) for i, text in docs}
    root = {i: i for i, _ in docs}
    for i in sorted(sets):
        for j in sorted(sets):
            (x, a), (y, b) = sets[i], sets[j]
            if j < i and root[i] != root[j] and (x == y or (a & b and len(a & b) >= 0.8 * len(a | b))):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_equals_brute_force(spark):
    rng = random.Random(9)
    make = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]
    docs = []
    for _ in range(25):
        words = make(rng.randint(3, 200))
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            docs.append((len(docs), " ".join(copy)))
    docs += [(len(docs) + i, text) for i, text in enumerate([None, "", "...", "one", "One!", "two", "long " * 50000, "long " * 50001])]
    rows = duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == classes_by_brute_force(docs)
    assert duplicate_classes(spark.createDataFrame(docs[:1], "doc_id long, text string").limit(0)).count() == 0


def test_links_inside_a_large_group_of_unlike_texts(spark):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=8)) for _ in range(n)]
    passage = words(204)
    docs = [passage[:150]] + [passage + words(45) for _ in range(600)] + [passage + words(n) for n in (22, 23)]
    docs = [(i, " ".join(text)) for i, text in enumerate(docs)]
    rows = duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: min(i, 601) for i, _ in docs}


def test_texts_first_meet_a_few_others_each(spark):
    entries = spark.createDataFrame([(i, 50, shingle, [7, 8], 60, [0] * 16) for i in range(300) for shingle in (7, 8)],
                                    "node long, size int, shingle long, firsts array<long>, reach long, sketch array<long>")
    classes = spark.createDataFrame([], "node long, root long")
    few = [tuple(pair) for pair in missed_pairs(entries, classes, 0.8, True).collect()]
    assert 299 <= len(few) < 3000 and max(Counter(node for pair in few for node in pair).values()) < 50
    assert missed_pairs(entries, classes, 0.8, False).count() == 300 * 299 / 2


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(2)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 3000, rng.integers(0, 400))).astype(np.uint64) for _ in range(2))
        apart = sum(bin(int(x) & (2**64 - 1)).count("1") for x in sketch(a) ^ sketch(b))
        assert apart <= len(np.setxor1d(a, b)) and (apart - len(np.setxor1d(a, b))) % 2 == 0
