"""Feed parsing, validation, quarantine and document projections on hand-made messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelflow.operators import documents
from reelflow.sources import feed

GOOD = ('{"age": 30, "function": "nurse", "gender": "F", "genre": ["Drama"], "movieId": 1, '
        '"name": "A (1994)", "number": "00123", "rating": 4, "release_date": "01-Jan-1994", '
        '"timestamp": 887736843000, "url": "http://x/1", "userId": 11}')

# Messages made up for the test, including broken ones a producer could emit.
MESSAGES = [
    (0, "key", GOOD),
    (1, "key", "{}"),
    (2, "key", '"user not found"'),
    (3, "key", '{"age": 6'),
    (4, "key", None),
    (5, None, ""),
    (6, "key", '{"age": "60", "movieId": 11, "userId": 1}'),
    (7, "key", '{"age": 60.0, "movieId": 2, "userId": 3, "number": 95076, "rating": 4.5}'),
    (8, "key", "[" + GOOD + ", " + GOOD + "]"),
    (9, "key", '{"movieId": "45", "userId": 3}'),
    (10, "key", '{"movieId": 45, "userId": null, "extra": true}'),
    (11, "key", '{"movieId": 3000000000, "userId": 3}'),
    (12, "key", '{"movieId": 4, "userId": 5, "function": true, "gender": "true", '
                '"name": ["A"], "url": {"u": 1}, "release_date": "[draft", "number": 95076.5}'),
]


def _feed(spark):
    return spark.createDataFrame(MESSAGES, "msg_offset long, msg_key string, msg_value string")


def test_permissive_parse(spark):
    got = {r["msg_offset"]: r for r in feed.parse_messages(_feed(spark)).collect()}
    assert got[0]["rating"] == 4.0 and got[0]["genre"] == ["Drama"] and got[0]["number"] == "00123"
    for offset in (1, 2, 3, 4, 5, 8):
        assert all(got[offset][f] is None for f in ("movieId", "userId", "age", "name"))
    assert got[6]["age"] is None and got[6]["movieId"] == 11
    assert got[7]["age"] is None and got[7]["number"] == "95076" and got[7]["rating"] == 4.5
    assert got[9]["movieId"] is None
    assert got[11]["movieId"] is None
    odd = got[12]
    assert (odd["function"], odd["gender"], odd["name"], odd["url"]) == (None, "true", None, None)
    assert odd["release_date"] == "[draft" and odd["number"] == "95076.5"


def test_valid_and_quarantine_cover_every_message_once(spark):
    df = _feed(spark)
    valid = {r["msg_offset"] for r in feed.valid_messages(df).collect()}
    quarantined = {r["msg_offset"]: (r["reason"], r["msg_value"])
                   for r in feed.quarantine_messages(df).collect()}
    assert valid == {0, 6, 7, 12}
    assert valid.isdisjoint(quarantined) and valid | set(quarantined) == set(range(13))
    assert quarantined[1][0] == "no_movie"
    for offset in (2, 3, 4, 5, 8):
        assert quarantined[offset][0] == "not_object"
    assert quarantined[4][1] is None and quarantined[5][1] == ""
    assert quarantined[9][0] == "no_movie"
    assert quarantined[10][0] == "no_user"


def test_rating_document_date_and_key(spark):
    got = {r["msg_offset"]: r for r in documents.doc_rating(_feed(spark)).collect()}
    assert got[0]["rating_date"] == "1998-02-17 17:34:03"
    assert got[0]["id"] == "111" and got[6]["id"] == "111"
    assert got[7]["rating_date"] is None


def test_key_collisions_count_distinct_pairs(spark):
    got = documents.rating_key_collisions(_feed(spark)).collect()
    assert [(r["id"], r["n_pairs"], r["n_messages"]) for r in got] == [("111", 2, 2)]


def test_movies_clean_needs_both_fields(spark):
    rows = [(i, "key", '{"movieId": %d, "userId": 1, "release_date": %s, "url": %s}' % (i, d, u))
            for i, (d, u) in enumerate([('"x"', '"y"'), ('""', '"y"'), ("null", '"y"'),
                                        ('"x"', '""'), ('" "', '"y"')])]
    df = spark.createDataFrame(rows, "msg_offset long, msg_key string, msg_value string")
    assert sorted(r["movieId"] for r in documents.movies_clean(df).collect()) == [0, 4]


def test_ratings_table_concat_key_loses_colliding_pairs(spark):
    from reelflow.operators import latest
    valid = feed.valid_messages(_feed(spark))
    by_pair = latest.ratings_table(valid).collect()
    by_id = latest.ratings_table(valid, key="concat").collect()
    assert len(by_pair) == 4 and len(by_id) == 3
    assert {r["msg_offset"] for r in by_id if r["id"] == "111"} == {6}


def test_time_text_ignores_session_zone(spark):
    from pyspark.sql import functions as F
    from reelflow.functions.time import ms_to_text, rating_time
    df = spark.createDataFrame([(887736843000,), (887736843999,), (0,), (-1,), (None,)], "ms long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        texts = [r[0] for r in df.select(ms_to_text(F.col("ms"))).collect()]
        epochs = [r[0] for r in df.select(ms_to_text(F.col("ms")).alias("t"))
                  .select(F.unix_timestamp(rating_time(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert texts == ["1998-02-17 17:34:03", "1998-02-17 17:34:03", "1970-01-01 00:00:00",
                     "1969-12-31 23:59:59", None]
    assert epochs == [887736843, 887736843, 0, -1, None]


def test_out_of_range_times_give_null_not_failure(spark):
    from pyspark.sql import functions as F
    from reelflow.functions.time import ms_to_text, seconds_to_ms
    df = spark.createDataFrame([(9_000_000_000_000_000_000, 9_300_000_000_000_000), (1, 1)],
                               "ms long, s long")
    got = df.select(ms_to_text(F.col("ms")).alias("t"), seconds_to_ms(F.col("s")).alias("m")).collect()
    assert got[0]["t"] is None and got[0]["m"] is None
    assert got[1]["t"] == "1970-01-01 00:00:00" and got[1]["m"] == 1000


def test_merging_the_same_messages_again_changes_nothing(spark):
    import tempfile
    from conftest import data_dir
    from reelflow.plans import feed as jobs, inputs
    root = data_dir("odd")
    path = tempfile.mkdtemp(prefix="merged-") + "/table"
    jobs.merge_into_table(spark, path, jobs.file_ratings(inputs.rating_rows(spark, root)))
    changes = jobs.feed_ratings(inputs.valid_feed(spark, root))
    once = sorted(tuple(r) for r in jobs.merge_into_table(spark, path, changes).collect())
    twice = sorted(tuple(r) for r in jobs.merge_into_table(spark, path, changes).collect())
    assert once == twice and jobs.current_version(spark, path) == 2
    assert len({(r[0], r[1]) for r in once}) == len(once)


def test_each_message_is_parsed_once_in_the_plan(spark):
    import contextlib
    import io
    from reelflow.operators import latest
    df = latest.movies_table(feed.valid_messages(_feed(spark)))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    plan = out.getvalue()
    assert plan.count("from_json(") == 1, plan


def test_exactly_one_object_is_a_message(spark):
    good = '{"movieId": 1, "userId": 2, "rating": 4}'
    rows = [good, f" {good}\n", good + good, good + " xyz", f"{good},{good}", "{'movieId':1,'userId':2}", "NaN",
            '{"movieId": 1, "userId": 2, "rating": "NaN"}', '{"movieId": 1, "userId": 2, "rating": NaN}', "{}", f"[{good}]"]
    df = spark.createDataFrame(list(enumerate(rows)), "msg_offset long, msg_value string").withColumn("msg_key", F.lit("key"))
    parsed = {r.msg_offset: r for r in feed.parse_messages(df).collect()}
    valid = {r.msg_offset for r in feed.valid_messages(df).collect()}
    reasons = {r.msg_offset: r.reason for r in feed.quarantine_messages(df).collect()}
    assert len(parsed) == len(rows) and valid == {0, 1, 7}
    assert parsed[7].rating is None
    assert reasons == {i: "no_movie" if i == 9 else "not_object" for i in range(11) if i not in valid}


def test_quarantines_keep_every_column(spark, tmp_path):
    from reelflow.plans import feed as jobs
    movies = spark.createDataFrame([(1, "a", ["x"], "01-Jan-1994", "u"), (2, "b", ["y"], "01-JAN-1994", "v")],
                                   "movieId int, title string, genre array<string>, release_date string, url string")
    assert [r.movieId for r in jobs.apply_movies_contract(movies, str(tmp_path / "m")).collect()] == [1]
    kept = spark.read.parquet(str(tmp_path / "m/quarantine")).first()
    assert tuple(kept) == (2, "b", ["y"], "01-JAN-1994", "v", "release_date_not_a_date")
    ratings = spark.createDataFrame([(1, 2, 4.0, "2020-01-01 00:00:00", "12"), (1, 3, 5.0, None, "13"),
                                     (9, 9, 1.0, "2020-01-01 00:00:00", "99999999999")],
                                    "movieId int, userId int, rating double, rating_date string, id string")
    assert [r.id for r in jobs.apply_ratings_contract(ratings, str(tmp_path / "r")).collect()] == [12]
    kept = {r.id: (r.rating, r.reason) for r in spark.read.parquet(str(tmp_path / "r/quarantine")).collect()}
    assert kept == {"13": (5.0, "no_rating_date"), "99999999999": (1.0, "id_not_int32")}


def test_text_after_or_around_the_object_is_refused(spark):
    """Made-up texts that hold an object and something more, as a broken producer could send them."""
    one = '{"movieId":1,"userId":2}'
    refused = [one + "]}", one + "] garbage }", one + ",null]}", one + " , null ] }", one + one, one + "," + one,
               "[" + one + "]", one + "x}", "{" + one + "}"]
    kept = [one, " " + one + "\n", '{"movieId":1,"userId":2,"name":"a },null] b"}', '{"movieId":1,"userId":2,"v":{"a":{}}}']
    rows = [(i, "key", text) for i, text in enumerate(refused + kept)]
    df = spark.createDataFrame(rows, "msg_offset long, msg_key string, msg_value string")
    assert {r.msg_offset for r in feed.valid_messages(df).collect()} == set(range(len(refused), len(rows)))
    assert {(r.msg_offset, r.reason) for r in feed.quarantine_messages(df).collect()} == {
        (i, "not_object") for i in range(len(refused))}
