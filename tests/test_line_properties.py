"""Random member-file lines: the Spark parser agrees with a plain Python reading
of the same rules (routing by field count, newest line per id, the age rule)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelflow.sources import lines

_FIELD = st.sampled_from(["", "1", "07", "24", "130", "n/a", "27.5", "M", "F", "x", "tt9",
                          "Ελπίδα", "a b", "9999999999", "0024"])
_PAD = st.sampled_from(["", " ", "\t", "  \t"])


@st.composite
def member_line(draw):
    n = draw(st.sampled_from([0, 1, 4, 5, 5, 5, 6]))
    ident = draw(st.sampled_from(["1", "2", "3", "12", "x1", ""]))
    fields = [ident] + [draw(_FIELD) for _ in range(max(0, n - 1))]
    body = "|".join(fields[:n]) if n else ""
    return draw(_PAD) + body + draw(_PAD)


def _python_parse(rows):
    kinds, users = {}, {}
    for line_no, line in rows:
        text = re.sub(r"^\s+|\s+$", "", line)
        n = 0 if text == "" else len(text.split("|"))
        kinds[line_no] = {0: "blank", 24: "movie", 2: "genre", 5: "user"}.get(n, "invalid")
        if n == 5 and re.fullmatch(r"[0-9]+", text.split("|")[0]):
            f = text.split("|")
            uid = int(f[0])
            if uid >= 2 ** 31:
                continue
            age = int(f[1]) if re.fullmatch(r"[0-9]{1,3}", f[1]) else None
            if uid not in users or users[uid][0] < line_no:
                users[uid] = (line_no, age, f[2], f[3], f[4])
    return kinds, users


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(member_line(), min_size=1, max_size=25))
def test_member_parser_matches_plain_python(spark, texts):
    rows = [(i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_no long, line string")
    empty = spark.createDataFrame([], "line_no long, line string")
    want_kinds, want_users = _python_parse(rows)
    got_kinds = {r["line_no"]: r["kind"] for r in
                 lines.route_records(empty, empty, df).collect()}
    got_users = {r["userId"]: (r["line_no"], r["age"], r["gender"], r["function"], r["number"])
                 for r in lines.parse_users(df).collect()}
    assert got_kinds == want_kinds
    assert got_users == want_users


_WORD = st.sampled_from(["star", "Star", "WARS", "café", "CAFÉ", "ελπίδα", "the", "2001", "a1"])
_SEP = st.sampled_from([" ", ", ", " (", ") ", "-", "!", ":", "  "])


@st.composite
def title_text(draw):
    words = draw(st.lists(_WORD, min_size=0, max_size=4))
    out = ""
    for w in words:
        out += draw(_SEP) + w
    return out


def _tokens(text):
    return [t.lower() for t in re.findall(r"[^\W_]+", text or "")]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(title_text(), min_size=1, max_size=8), st.lists(title_text(), min_size=1, max_size=8))
def test_title_search_matches_brute_force(spark, titles, queries):
    from reelflow.operators import search
    movies = spark.createDataFrame([(i + 1, t, [], "d", "u") for i, t in enumerate(titles)],
                                   "movieId int, title string, genre array<string>, "
                                   "release_date string, url string")
    reqs = spark.createDataFrame([(i + 1, "/movie/", q) for i, q in enumerate(queries)],
                                 "request_id long, route string, title string")
    got = {r["request_id"]: (r["n_hits"], r["movieId"])
           for r in search.title_search(reqs, movies).collect()}
    for i, q in enumerate(queries):
        qt = _tokens(q)
        hits = [(len(_tokens(t)), m + 1) for m, t in enumerate(titles)
                if len(qt) == 1 and qt[0] in _tokens(t)]
        assert got[i + 1] == (len(hits), min(hits)[1] if hits else None)
    got_all = {(r["request_id"], r["movieId"]) for r in
               search.title_search_all(reqs, movies).collect()}
    want_all = {(i + 1, m + 1) for i, q in enumerate(queries) for m, t in enumerate(titles)
                if _tokens(q) and set(_tokens(q)) <= set(_tokens(t))}
    assert got_all == want_all


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 2 ** 31 - 1), st.integers(1, 2 ** 31 - 1)),
                min_size=1, max_size=30), st.integers(0, 10 ** 6))
def test_hash_bucket_matches_md5(spark, pairs, seed):
    import hashlib

    from pyspark.sql import functions as F

    from reelflow.operators.splits import hash_bucket
    df = spark.createDataFrame(pairs, "userId int, movieId int")
    got = [r["b"] for r in df.select(hash_bucket(F.col("userId"), F.col("movieId"), seed)
                                     .alias("b")).collect()]
    want = [int(hashlib.md5(f"{u}:{m}:{seed}".encode()).hexdigest()[:8], 16) % 100
            for u, m in pairs]
    assert got == want
