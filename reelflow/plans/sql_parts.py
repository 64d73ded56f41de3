"""Shared pieces of the DuckDB SQL that states what each job returns.

The statements run over the input tables registered as views under their
names. They restate the parsing rules independently of the Spark code, so a
test comparing both catches a slip in either.
"""

# A line trimmed of white space at both ends and split on '|'.
_SPLIT = "string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '|')"
_TRIMMED = "regexp_replace(line, '^\\s+|\\s+$', '', 'g')"

GENRES = f"""
g_split AS (
  SELECT line_no, {_TRIMMED} AS t, {_SPLIT} AS f FROM genre_lines
),
genres AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS position,
         regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS name, CAST(f[2] AS INTEGER) AS id
  FROM g_split
  WHERE t <> '' AND len(f) = 2 AND regexp_full_match(f[2], '[0-9]+')
),
genre_list AS (
  SELECT list(name ORDER BY position) AS names FROM genres WHERE position < 19
)"""

TITLES = f"""
t_split AS (
  SELECT line_no, {_TRIMMED} AS t, {_SPLIT} AS f FROM title_lines
),
titles AS (
  SELECT line_no, CAST(f[1] AS INTEGER) AS movieId, f,
         list_transform(list_filter(range(6, 25), lambda i: f[i] = '1'),
                        lambda i: names[i - 5]) AS genre
  FROM t_split, genre_list
  WHERE t <> '' AND len(f) = 24 AND regexp_full_match(f[1], '[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
),
movies AS (
  SELECT movieId, line_no, f[2] AS name, f[3] AS release_date, f[5] AS url, genre
  FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY line_no DESC) AS rn
        FROM titles)
  WHERE rn = 1
)"""

USERS = f"""
m_split AS (
  SELECT line_no, {_TRIMMED} AS t, {_SPLIT} AS f FROM member_lines
),
members AS (
  SELECT line_no, CAST(f[1] AS INTEGER) AS userId, f
  FROM m_split
  WHERE t <> '' AND len(f) = 5 AND regexp_full_match(f[1], '[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
),
users AS (
  SELECT userId, line_no,
         CASE WHEN regexp_full_match(f[2], '[0-9]{{1,3}}') THEN CAST(f[2] AS INTEGER) END AS age,
         f[3] AS gender, f[4] AS "function", f[5] AS number
  FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY line_no DESC) AS rn
        FROM members)
  WHERE rn = 1
)"""

OCCUPATIONS = f"""
o_split AS (
  SELECT line_no, {_TRIMMED} AS t FROM occupation_lines
),
occupations AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS position, t AS name
  FROM o_split WHERE t <> ''
)"""

DOCUMENTS = """
docs AS (
  SELECT r.line_no AS pos, m.movieId, m.name, m.release_date, m.url, m.genre, u.userId,
         r.rating, r.unix_s * 1000 AS "timestamp", u.age, u.gender, u."function", u.number
  FROM rating_rows r
  JOIN movies m ON r.item_id = m.movieId
  JOIN users u ON r.user_id = u.userId
)"""

VALID_RATINGS = """
valid_ratings AS (
  SELECT * FROM rating_rows
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND unix_s IS NOT NULL
    AND rating BETWEEN 1 AND 5
)"""


def _int_field(name: str, sql_type: str, lo: int, hi: int) -> str:
    path = f"'$.{name}'"
    return (f"CASE WHEN json_type(v, {path}) IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract_string(v, {path}) AS HUGEINT) BETWEEN {lo} AND {hi} "
            f"THEN CAST(json_extract_string(v, {path}) AS {sql_type}) END")


def _text_field(name: str) -> str:
    path = f"'$.{name}'"
    return (f"CASE WHEN json_type(v, {path}) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract_string(v, {path}) END")


_INT32 = (-(2 ** 31), 2 ** 31 - 1)
_INT64 = (-(2 ** 63), 2 ** 63 - 1)

# Every feed message parsed the permissive way: fields of the wrong JSON type
# are null (numbers in text fields become text); anything but one JSON
# object gives all fields null.
MESSAGES = f"""
raw_messages AS (
  SELECT msg_offset, msg_key, msg_value,
         CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
              THEN msg_value END AS v
  FROM feed_messages
),
messages AS (
  SELECT msg_offset, msg_key, msg_value,
    {_int_field('age', 'INTEGER', *_INT32)} AS age,
    {_text_field('function')} AS "function",
    {_text_field('gender')} AS gender,
    CASE WHEN json_type(v, '$.genre') = 'ARRAY'
         THEN json_extract_string(v, '$.genre[*]') END AS genre,
    {_int_field('movieId', 'INTEGER', *_INT32)} AS movieId,
    {_text_field('name')} AS name,
    {_text_field('number')} AS number,
    CASE WHEN json_type(v, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(v, '$.rating') AS DOUBLE) END AS rating,
    {_text_field('release_date')} AS release_date,
    {_int_field('timestamp', 'BIGINT', *_INT64)} AS "timestamp",
    {_text_field('url')} AS url,
    {_int_field('userId', 'INTEGER', *_INT32)} AS userId,
    v IS NOT NULL AS is_object
  FROM raw_messages
),
valid AS (
  SELECT * FROM messages WHERE movieId IS NOT NULL AND userId IS NOT NULL
),
feed_movies AS (
  SELECT movieId, name AS title, genre, release_date, url, msg_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY msg_offset DESC) AS rn
        FROM valid WHERE release_date <> '' AND url <> '')
  WHERE rn = 1
),
feed_users AS (
  SELECT userId, age, "function", gender, number AS zipCode, msg_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY msg_offset DESC) AS rn
        FROM valid)
  WHERE rn = 1
)"""

# Unix milliseconds as UTC 'yyyy-MM-dd HH:mm:ss', fraction dropped.
def ms_text(col: str) -> str:
    return f"strftime(make_timestamp(CAST(floor({col} / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"


def with_ctes(*parts: str) -> str:
    """A WITH clause of the given CTE fragments."""
    return "WITH " + ",".join(parts)
