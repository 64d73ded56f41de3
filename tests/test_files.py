"""Reading raw text files into the job tables."""

from __future__ import annotations

import os
import tempfile

from reelflow.operators import joins
from reelflow.sources import files, lines


def test_raw_files_feed_the_jobs(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    genres = "\n".join([f"G{i}|{i}" for i in range(19)] + [""]) + "\n"
    flags = ["0"] * 19
    flags[2] = "1"
    titles = ("1|Old (1990)|01-Jan-1990||http://x/1|" + "|".join(flags) + "\n"
              "2|Two (1991)|01-Jan-1991||http://x/2|" + "|".join(["0"] * 19) + "\n"
              "1|New (1990)|01-Jan-1990||http://x/1|" + "|".join(flags) + "\n")
    members = "1|24|M|nurse|00123\n2|n/a|F|baker|99999\n"
    ratings = "1\t1\t5\t881250949\n2\t2\t3\t891717742\nx\t1\t4\t1\n1\t9\t2\t5\n"
    for name, body in [("genre.txt", genres), ("title.txt", titles), ("member.txt", members),
                       ("ratings.tsv", ratings)]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(body)
    g = files.read_lines(spark, os.path.join(folder, "genre.txt"))
    t = files.read_lines(spark, os.path.join(folder, "title.txt"))
    m = files.read_lines(spark, os.path.join(folder, "member.txt"))
    r = files.read_rating_file(spark, os.path.join(folder, "ratings.tsv"))
    movies = lines.parse_movies(g, t)
    users = lines.parse_users(m)
    got = {row["movieId"]: (row["name"], row["genre"]) for row in movies.collect()}
    assert got == {1: ("New (1990)", ["G2"]), 2: ("Two (1991)", [])}
    rating_rows = sorted(r.collect(), key=lambda row: row["line_no"])
    assert [row["user_id"] for row in rating_rows] == [1, 2, None, 1]
    docs = joins.all_in_one(r, movies, users).collect()
    assert sorted((d["userId"], d["movieId"], d["rating"], d["timestamp"]) for d in docs) == [
        (1, 1, 5, 881250949000), (2, 2, 3, 891717742000)]
