"""Parsers of the flat text files: genre, occupation, title and member lines.

Each file arrives as (line_no, line) rows. A line is trimmed of white space at
both ends and split on '|' with no quoting, so quotes are plain text. Blank
lines are skipped (they never end a file) and lines of the wrong shape are set
aside in a quarantine rather than failing the run.

Title and member files may define the same id on several lines; the line with
the highest line number is the newest and wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.defaults import GENRE_FLAGS
from reelflow.functions.text import decimal_int, is_decimal, split_pipe, trim_ws
from reelflow.operators.ranking import number_rows


# Field counts that identify a record kind.
MOVIE_FIELDS, GENRE_FIELDS, USER_FIELDS = 24, 2, 5


def split_lines(lines: DataFrame) -> DataFrame:
    """(line_no, line) -> plus ``text`` (trimmed), ``fields`` and ``n_fields``.

    A blank line has null ``fields`` and ``n_fields`` 0.
    """
    text = trim_ws(F.col("line"))
    return (lines.select("line_no", "line", text.alias("text"))
            .withColumn("fields", F.when(F.col("text") != "", split_pipe(F.col("text"))))
            .withColumn("n_fields", F.coalesce(F.size("fields"), F.lit(0)).cast("int")))


def _kind(n_fields: Column) -> Column:
    return (F.when(n_fields == 0, "blank")
            .when(n_fields == MOVIE_FIELDS, "movie")
            .when(n_fields == GENRE_FIELDS, "genre")
            .when(n_fields == USER_FIELDS, "user")
            .otherwise("invalid"))


def route_records(genre_lines: DataFrame, title_lines: DataFrame,
                  member_lines: DataFrame) -> DataFrame:
    """Classify every line of the three files by field count.

    kind is 'blank', 'movie' (24 fields), 'genre' (2), 'user' (5) or
    'invalid', whatever file the line came from. Columns: file, line_no,
    kind, n_fields, text.
    """
    parts = [split_lines(df).withColumn("file", F.lit(name))
             for name, df in (("genre", genre_lines), ("title", title_lines),
                              ("member", member_lines))]
    routed = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return routed.select("file", "line_no", _kind(F.col("n_fields")).alias("kind"),
                         "n_fields", "line")


def invalid_lines(routed: DataFrame) -> DataFrame:
    """The quarantine of ``route_records``: file, line_no and the raw text."""
    return routed.where(F.col("kind") == "invalid").select("file", "line_no", "line")


def parse_genres(genre_lines: DataFrame) -> DataFrame:
    """Valid 'name|id' lines -> position (0-based, line order), name, id.

    position, not id, is what the title flags refer to.
    """
    f = F.col("fields")
    valid = (split_lines(genre_lines)
             .where((F.col("n_fields") == GENRE_FIELDS) & is_decimal(f[1]))
             .select("line_no", trim_ws(f[0]).alias("name"), decimal_int(f[1]).alias("id")))
    return (number_rows(valid, "line_no", name="position", start=0)
            .select(F.col("position").cast("int"), "name", "id"))


def parse_occupations(occupation_lines: DataFrame) -> DataFrame:
    """Non-blank occupation lines -> position (0-based, line order), name."""
    lines = split_lines(occupation_lines).where(F.col("n_fields") > 0)
    return (number_rows(lines.select("line_no", F.col("text").alias("name")), "line_no",
                        name="position", start=0)
            .select(F.col("position").cast("int"), "name"))


def genre_names(genres: DataFrame) -> Column:
    """Scalar subquery: the names of the genres at positions 0-18, in order.

    Only the first nineteen positions can be named by a title flag, so the
    value has at most nineteen entries whatever the size of the genre file.
    """
    ordered = F.array_sort(F.collect_list(F.struct("position", "name")))
    return (genres.where(F.col("position") < GENRE_FLAGS)
            .agg(F.transform(ordered, lambda s: s["name"]).alias("names"))
            .scalar())


def decode_flags(fields: Column, names: Column) -> Column:
    """Names of the genre flags (fields 6-24) whose text is exactly '1'."""
    flag_index = F.sequence(F.lit(5), F.lit(MOVIE_FIELDS - 1))
    set_flags = F.filter(flag_index, lambda i: F.get(fields, i) == F.lit("1"))
    return F.transform(set_flags, lambda i: F.get(names, i - F.lit(5)))


def with_genres(titles: DataFrame, genre_lines: DataFrame) -> DataFrame:
    """Add ``genre``, the decoded flags of ``fields``, to parsed title lines."""
    names = "_genre_names"
    return (titles.withColumn(names, genre_names(parse_genres(genre_lines)))
            .withColumn("genre", decode_flags(F.col("fields"), F.col(names)))
            .drop(names))


def valid_title_lines(title_lines: DataFrame) -> DataFrame:
    """Title lines of 24 fields whose first field is a decimal id.

    Columns: line_no, movieId, fields.
    """
    f = F.col("fields")
    return (split_lines(title_lines)
            .where((F.col("n_fields") == MOVIE_FIELDS) & is_decimal(f[0]))
            .select("line_no", decimal_int(f[0]).alias("movieId"), "fields")
            .where(F.col("movieId").isNotNull()))


def genre_decode(genre_lines: DataFrame, title_lines: DataFrame) -> DataFrame:
    """Every valid title line with its genre names joined by '|' and their count."""
    decoded = with_genres(valid_title_lines(title_lines), genre_lines)
    return decoded.select("line_no", "movieId",
                          F.array_join("genre", "|").alias("genre_names"),
                          F.size("genre").cast("int").alias("n_genres"))


def parse_movies(genre_lines: DataFrame, title_lines: DataFrame) -> DataFrame:
    """One film per movieId from its newest valid title line.

    Columns: movieId, line_no, name, release_date, url, genre. Field 4 (video
    date) is dropped; texts are kept unchanged.
    """
    f = F.col("fields")
    latest = (valid_title_lines(title_lines)
              .groupBy("movieId")
              .agg(F.max_by(F.struct("line_no", "fields"), F.col("line_no")).alias("w"))
              .select("movieId", "w.line_no", "w.fields"))
    return with_genres(latest, genre_lines).select(
        "movieId", "line_no", f[1].alias("name"), f[2].alias("release_date"), f[4].alias("url"),
        "genre")


def parse_users(member_lines: DataFrame) -> DataFrame:
    """One member per userId from the newest valid member line.

    age is an int when field 2 is one to three decimal digits, else null;
    gender, function (occupation) and number (zip) are kept as written.
    """
    f = F.col("fields")
    valid = (split_lines(member_lines)
             .where((F.col("n_fields") == USER_FIELDS) & is_decimal(f[0]))
             .select("line_no", decimal_int(f[0]).alias("userId"), "fields")
             .where(F.col("userId").isNotNull()))
    latest = (valid.groupBy("userId")
              .agg(F.max_by(F.struct("line_no", "fields"), F.col("line_no")).alias("w"))
              .select("userId", "w.line_no", "w.fields"))
    age = F.when(f[1].rlike(r"^[0-9]{1,3}$"), f[1].try_cast("int"))
    return latest.select("userId", "line_no", age.alias("age"), f[2].alias("gender"),
                         f[3].alias("function"), f[4].alias("number"))


def rejected_lines(genre_lines: DataFrame, title_lines: DataFrame,
                   member_lines: DataFrame) -> DataFrame:
    """Non-blank lines each file's parser rejects: file, line_no, line, reason.

    reason is 'field_count' when the line does not have its file's number of
    fields, 'bad_id' when the id field is not a decimal integer in int range.
    Blank lines are skipped, not rejected.
    """
    rules = (("genre", genre_lines, GENRE_FIELDS, 1), ("title", title_lines, MOVIE_FIELDS, 0),
             ("member", member_lines, USER_FIELDS, 0))
    parts = []
    for name, df, n, id_field in rules:
        f = F.col("fields")
        reason = (F.when(F.col("n_fields") != n, "field_count")
                  .when(decimal_int(f[id_field]).isNull(), "bad_id"))
        parts.append(split_lines(df).where(F.col("n_fields") > 0)
                     .select(F.lit(name).alias("file"), "line_no", "line", reason.alias("reason"))
                     .where(F.col("reason").isNotNull()))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
