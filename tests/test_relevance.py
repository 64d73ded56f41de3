"""Search by relevance and despite typing errors, on films and requests made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache

import pytest

from reelflow.operators import relevance

FILMS = [(1, "The Crying Game (1992)"), (2, "The Game"), (3, "Crying, crying and crying again"), (4, "Café au lait"),
         (5, "ca"), (6, "abc"), (7, ""), (8, None), (9, "?!"), (10, "Gmae of the ages"), (11, "x" * 700 + "yz"),
         (12, "The Game"), (13, "Game Game the"), (14, "𝒳𝒴 été"), (15, "The 39 Steps")]
REQUESTS = ["the game", "GAME the", "crying", "cryign gaem", "café", "cafe", "ca", "acb", "bca", "", None, "!!", "ages ages",
            "x" * 700 + "zy", "x" * 698, "été", "ete", "39 stpes", "the", "agian cying", "unknown"]


@pytest.fixture(scope="module")
def tables(spark):
    requests = [(i, "/movie/", title) for i, title in enumerate(REQUESTS)] + [(99, "/", "the game")]
    return (spark.createDataFrame(requests, "request_id bigint, route string, title string"),
            spark.createDataFrame(FILMS, "movieId int, title string"))


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@cache
def distance(a, b):
    """Least number of insertions, deletions, replacements and swaps of neighbours, edits of a swapped pair included."""
    last_row, far = {}, len(a) + len(b)
    d = {(-1, -1): far} | {(i, -1): far for i in range(len(a) + 1)} | {(-1, j): far for j in range(len(b) + 1)}
    d |= {(i, 0): i for i in range(len(a) + 1)} | {(0, j): j for j in range(len(b) + 1)}
    for i in range(1, len(a) + 1):
        last_match = 0
        for j in range(1, len(b) + 1):
            row, col = last_row.get(b[j - 1], 0), last_match
            same = a[i - 1] == b[j - 1]
            last_match = j if same else last_match
            d[i, j] = min(d[i - 1, j - 1] + (not same), d[i, j - 1] + 1, d[i - 1, j] + 1,
                          d[row - 1, col - 1] + (i - row - 1) + 1 + (j - col - 1))
        last_row[a[i - 1]] = i
    return d[len(a), len(b)]


def test_typos_equal_plain_search(tables):
    expected = set()
    for i, request in enumerate(REQUESTS):
        asked = set(words(request))
        for film, title in FILMS:
            least = [min((distance(w, t) for t in words(title) if abs(len(w) - len(t)) < 3), default=99) for w in asked]
            if asked and all(n <= (0 if len(w) < 3 else 1 if len(w) < 6 else 2) for w, n in zip(asked, least)):
                expected.add((i, film, sum(least)))
    got = [tuple(r) for r in relevance.search_despite_typos(*tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_relevance_equals_plain_scores(tables, monkeypatch):
    monkeypatch.setattr(relevance, "SLICE_FILMS", 2)
    titles = {film: Counter(words(title)) for film, title in FILMS if words(title)}
    mean = sum(t.total() for t in titles.values()) / len(titles)
    expected = set()
    for i, request in enumerate(REQUESTS):
        scores = {}
        for word in set(words(request)):
            n = sum(word in t for t in titles.values())
            for film, t in titles.items():
                if word in t:
                    scores[film] = scores.get(film, 0) + math.log(1 + (len(titles) - n + 0.5) / (n + 0.5)) * t[word] / (
                        t[word] + 1.2 * (0.25 + 0.75 * t.total() / mean))
        best = sorted((-round(score, 6), film) for film, score in scores.items())[:3]
        expected |= {(i, rank, film, -score, len(scores)) for rank, (score, film) in enumerate(best, 1)}
    assert {tuple(r) for r in relevance.search_by_relevance(*tables, k=3).collect()} == expected


def test_no_films_or_requests(tables):
    requests, films = tables
    for search in (relevance.search_by_relevance, relevance.search_despite_typos):
        assert search(requests.limit(0), films).isEmpty() and search(requests, films.limit(0)).isEmpty()


def test_no_table_of_all_hits_is_stored(spark, monkeypatch):
    stored = []
    keep = relevance.materialize
    monkeypatch.setattr(relevance, "materialize", lambda df, job: stored.append(keep(df, job)) or stored[-1])
    requests = spark.createDataFrame([(i, "/movie/", f"the {i}") for i in range(60)], "request_id bigint, route string, title string")
    films = spark.createDataFrame([(i, f"The {i}") for i in range(60)], "movieId int, title string")
    found = relevance.search_by_relevance(requests, films, k=2).collect()
    assert len(found) == 120 and all(row.n_hits == 60 for row in found)
    assert max(table.count() for table in stored) <= 61


def test_candidates_with_typos_are_checked_where_they_are_joined(tables):
    plan = relevance.search_despite_typos(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and not re.search(r"Aggregate \[words#\d+, movieId#\d+", plan)
