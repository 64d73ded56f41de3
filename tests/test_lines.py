"""Parsers of the flat files on hand-made lines, odd ones included."""

from __future__ import annotations

from reelflow.sources import lines

GENRES = ["unknown|0", "Action|1", "Adventure|2 ", "", "Animation|3"] + \
    [f"G{i}|{i}" for i in range(4, 19)] + [""]


def _lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no long, line string")


def _title(mid, title, flags, date="01-Jan-1994", url="http://x/1"):
    return "|".join([str(mid), title, date, "", url] + flags)


def test_route_records_by_field_count(spark):
    genre = _lines(spark, ["a|1", "", "b|2"])
    title = _lines(spark, [_title(1, "A", ["0"] * 19), "1|2|3", "  ", "9|x|y|z|w", "a|b|c"])
    member = _lines(spark, ["1|20|M|x|1", "1|20|M|x|1|extra", "\t2|30|F|y|2 "])
    got = {(r["file"], r["line_no"]): (r["kind"], r["n_fields"])
           for r in lines.route_records(genre, title, member).collect()}
    assert got[("genre", 2)] == ("blank", 0)
    assert got[("genre", 3)] == ("genre", 2)
    assert got[("title", 1)] == ("movie", 24)
    assert got[("title", 2)] == ("invalid", 3)
    assert got[("title", 3)] == ("blank", 0)
    assert got[("title", 4)] == ("user", 5)
    assert got[("member", 2)] == ("invalid", 6)
    assert got[("member", 3)] == ("user", 5)
    quarantined = {(r["file"], r["line_no"]) for r in
                   lines.invalid_lines(lines.route_records(genre, title, member)).collect()}
    assert quarantined == {("title", 2), ("title", 5), ("member", 2)}


def test_genres_are_positioned_by_valid_lines(spark):
    got = lines.parse_genres(_lines(spark, GENRES)).orderBy("position").collect()
    assert [(r["position"], r["name"], r["id"]) for r in got[:4]] == [
        (0, "unknown", 0), (1, "Action", 1), (2, "Adventure", 2), (3, "Animation", 3)]
    assert len(got) == 19


def test_movies_decode_flags_and_keep_newest_line(spark):
    all_set = ["1"] * 19
    one = ["0"] * 19
    one[3] = "1"
    odd_flags = [" 1", "y"] + ["0"] * 17
    titles = _lines(spark, [
        _title(1, 'Old "Title", The', one),
        "",
        _title(2, "Everything", all_set),
        _title(3, "Nothing", odd_flags, date="1994", url=""),
        _title(1, "Ελπίδα (2017)", one),
        "tt4|Bad id|01-Jan-1994||u|" + "|".join(["0"] * 19),
        "5|A|B|title with | inside|01-Jan-1994||u|" + "|".join(["0"] * 19),
    ])
    got = {r["movieId"]: r for r in lines.parse_movies(_lines(spark, GENRES), titles).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["name"] == "Ελπίδα (2017)" and got[1]["line_no"] == 5
    assert got[1]["genre"] == ["Animation"]
    assert len(got[2]["genre"]) == 19 and got[2]["genre"][0] == "unknown"
    assert got[3]["genre"] == [] and got[3]["release_date"] == "1994" and got[3]["url"] == ""


def test_users_age_rule_and_newest_line(spark):
    members = _lines(spark, [
        "1|24|M|technician|85711", "2|n/a|F|other|00123", "3|27.5|m||", "4|130|X|Writer|T8H1N",
        "1|25|M|technician|85711", "5|0024|F|nurse|1", "6||F|nurse|1", "7|20|M|x"])
    got = {r["userId"]: r for r in lines.parse_users(members).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6}
    assert got[1]["age"] == 25 and got[1]["line_no"] == 5
    assert got[2]["age"] is None and got[2]["number"] == "00123"
    assert got[3]["age"] is None and got[3]["gender"] == "m" and got[3]["function"] == ""
    assert got[4]["age"] == 130
    assert got[5]["age"] is None
    assert got[6]["age"] is None


def test_occupations_skip_blank_lines(spark):
    got = lines.parse_occupations(_lines(spark, ["admin", "", " artist ", ""])).orderBy("position")
    assert [(r["position"], r["name"]) for r in got.collect()] == [(0, "admin"), (1, "artist")]


def test_rejected_lines_by_file_rule(spark):
    genre = _lines(spark, ["a|1", "", "b|x", "c"])
    title = _lines(spark, [_title(1, "A", ["0"] * 19), _title("tt2", "B", ["0"] * 19),
                           "9|x|y|z|w", "   "])
    member = _lines(spark, ["1|20|M|x|1", "9999999999|20|M|x|1", "2|3"])
    got = {(r["file"], r["line_no"]): r["reason"] for r in
           lines.rejected_lines(genre, title, member).collect()}
    assert got == {("genre", 3): "bad_id", ("genre", 4): "field_count",
                   ("title", 2): "bad_id", ("title", 3): "field_count",
                   ("member", 2): "bad_id", ("member", 3): "field_count"}


def test_months_tokens_and_blanks_as_written(spark):
    from pyspark.sql import functions as F
    from reelflow.functions.text import tokens
    from reelflow.functions.time import release_date
    from reelflow.operators.quality import complete_users
    days = spark.createDataFrame([("01-Jan-1994",), ("01-JAN-1994",), ("01-jan-1994",), ("31-Feb-1994",), ("1-Jan-1994",)], "d string")
    assert [str(r[0]) for r in days.select(release_date(F.col("d"))).collect()] == ["1994-01-01"] + ["None"] * 4
    title = spark.createDataFrame([("\u0130stanbul (1994)",)], "t string").select(tokens(F.col("t")).alias("w")).first().w
    assert len(title) == 2
    users = spark.createDataFrame([(1, 30, "M", "\t", "1"), (2, 30, "F", "writer", "2")],
                                  "userId int, age int, gender string, function string, number string")
    assert [r.userId for r in complete_users(users).collect()] == [2]
