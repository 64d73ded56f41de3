"""Benchmark phrases against a plain reading of the rule."""

from __future__ import annotations

import random
import re

from reelflow.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def plain(docs, items, size=10):
    out = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(size, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if n and tuple(own[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        out[doc_id] = (len(own), len(hit), sorted(found))
    return out


ITEMS = [(1, "The quick brown fox jumps over the lazy dog while Äpfel fall from the old tree"),
         (2, "alpha alpha alpha alpha alpha alpha alpha alpha alpha alpha alpha alpha"),
         (3, "short item"), (4, ""), (5, None), (11, "Short ITEM!")]
PHRASE = "quick, brown fox-jumps over the LAZY dog while Äpfel"
DOCS = [(1, f"before {PHRASE} after"), (2, f"{PHRASE} {PHRASE}"), (3, "quick brown fox jumps over the"),
        (4, "alpha " * 25), (5, "a Short  item here, short items"), (6, None), (7, ""),
        (8, "quick brown fox jumps over a lazy dog while Äpfel fall"),
        (9, "word " * 30000 + PHRASE), (10, "äpfel ÄPFEL short\nitem"), (12, "!!! the THE the the...")]


def test_matches_a_plain_search(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = {r.doc_id: r for r in find_contamination(docs, items).collect()}
    assert {k: (r.n_words, r.n_hit, r.item_ids) for k, r in rows.items()} == plain(DOCS, ITEMS)
    assert rows[8].near_ids == ["1"] and rows[8].n_hit == 0


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "short item"), (1, "short item"), (None, "x")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(3, "short item")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.n_hit) for r in find_contamination(docs, items).collect()) == [
        (0, 0), (1, 2), (1, 2)]
    assert [r.n_hit for r in find_contamination(docs, items.limit(0)).collect()] == [0, 0, 0]
    assert find_contamination(docs.limit(0), items).count() == 0


def test_near_matches_without_the_rarest_words(spark):
    docs = spark.createDataFrame([(1, "in May Bob and Eve went to the old mill"), (2, "and went to the old mill in May")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "in May Zoltan and Ximena went to the old mill")], "item_id long, text string")
    assert {r.doc_id: (r.n_hit, r.near_ids) for r in find_contamination(docs, items).collect()} == {1: (0, ["1"]), 2: (0, [])}


def test_near_matches_equal_a_plain_search(spark):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices("abcdefg", k=rng.choice((7, 8, 9, 10, 14))))) for i in range(25)]
    docs = [(i, None) for i in range(3)]
    for i in range(3, 90):
        copied = rng.choice(items)[1].split()
        for _ in range(rng.randrange(4)):
            copied[rng.randrange(len(copied))] = rng.choice("xyz")
        docs.append((i, " ".join(rng.choices("abcdefgh", k=rng.randrange(6)) + copied + rng.choices("abcdefgh", k=rng.randrange(6)))))
    exact = plain(docs, items)
    near = {}
    for doc_id, text in docs:
        own, near[doc_id] = words(text), set()
        for item_id, item in items:
            item = words(item)
            for shift in range(-len(item), len(own)):
                same = [0 <= shift + p < len(own) and own[shift + p] == word for p, word in enumerate(item)]
                if any(sum(same[p:p + 10]) >= 8 for p in range(len(item))):
                    near[doc_id].add(str(item_id))
    rows = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == exact
    assert {r.doc_id: r.near_ids for r in rows} == {k: sorted(v - set(exact[k][2])) for k, v in near.items()}
    assert sum(bool(r.near_ids) for r in rows) > 10
