"""The fan-out stream ends equal to the batch tables, however it is cut,
stopped and restarted, and a retried batch changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dir
from reelflow.operators import documents, latest
from reelflow.plans import feed as feed_jobs
from reelflow.sources import feed as feed_source
from reelflow.streaming import ingest, jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_parts(spark, src, bounds):
    whole = spark.read.parquet(data_dir("odd") + "/feed_messages.parquet")
    for lo, hi in bounds:
        (whole.where((F.col("msg_offset") >= lo) & (F.col("msg_offset") < hi)).coalesce(1)
         .write.mode("append").parquet(src))
    return whole


def test_restart_and_retry_give_the_batch_tables(spark):
    src = tempfile.mkdtemp(prefix="feed-src-")
    tables = ingest.FeedTables(tempfile.mkdtemp(prefix="feed-tables-"))
    whole = _write_parts(spark, src, [(0, 2500), (2500, 5000)])
    ingest.run_ingest(spark, src, tables, max_files_per_trigger=1)
    first = ingest.read_table(spark, tables, "all_in_one").count()
    _write_parts(spark, src, [(5000, 7500), (7500, 1 << 40)])
    ingest.run_ingest(spark, src, tables, max_files_per_trigger=1)

    valid = feed_source.valid_messages(whole)
    expected = {
        "all_in_one": documents.all_in_one_rows(valid),
        "movies": latest.movies_table(valid),
        "users": latest.users_table(valid),
        "ratings": latest.ratings_table(valid),
    }
    for name, want in expected.items():
        assert _rows(ingest.read_table(spark, tables, name)) == _rows(want.select(*ingest.COLUMNS[name]))
    assert 0 < first < ingest.read_table(spark, tables, "all_in_one").count()
    assert (_rows(ingest.read_quarantine(spark, tables))
            == _rows(feed_source.quarantine_messages(whole)))

    # A batch written again after a failure replaces its own output.
    part = whole.where(F.col("msg_offset") < 2500)
    ingest.write_batch(part, 0, tables)
    for name, want in expected.items():
        assert _rows(ingest.read_table(spark, tables, name)) == _rows(want.select(*ingest.COLUMNS[name]))


def test_fan_out_counts_match_tables(spark):
    root = data_dir("odd")
    got = {r["table_name"]: r["n_rows"] for r in jobs.fan_out(spark, root).collect()}
    assert got["movies"] == feed_jobs.movies_table(spark, root).count()
    assert got["users"] == feed_jobs.users_table(spark, root).count()
    assert got["ratings"] == feed_jobs.ratings_table(spark, root).count()
    assert got["all_in_one"] == feed_jobs.valid_messages(spark, root).count()


def test_stream_top_movies_equals_batch_ranking(spark):
    root = data_dir("odd")
    sql = feed_jobs.with_ctes(feed_jobs.MESSAGES) + """
    SELECT CAST(row_number() OVER (ORDER BY n DESC, movieId) AS INTEGER) AS rank, movieId,
           n AS n_messages, avg_rating
    FROM (SELECT movieId, count(*) AS n, avg(rating) AS avg_rating FROM valid GROUP BY movieId)
    ORDER BY n DESC, movieId LIMIT 10"""
    assert_same(jobs.stream_top_movies(spark, root), sql, root)


def test_debug_console_sink_shows_every_batch(spark, capsys):
    root = data_dir("sf0.001")
    log = jobs.debug_console_sink(spark, root, rows=2)
    assert {r["table_name"] for r in log.collect()} == {"movies", "users", "ratings"}


def test_compaction_keeps_table_content(spark):
    src = tempfile.mkdtemp(prefix="feed-src-")
    tables = ingest.FeedTables(tempfile.mkdtemp(prefix="feed-tables-"))
    whole = _write_parts(spark, src, [(0, 3000), (3000, 6000)])
    ingest.run_ingest(spark, src, tables, max_files_per_trigger=1)
    for name in ("movies", "users", "ratings"):
        assert ingest.compact(spark, tables, name) == 1
    _write_parts(spark, src, [(6000, 1 << 40)])
    ingest.run_ingest(spark, src, tables, max_files_per_trigger=1)
    valid = feed_source.valid_messages(whole)
    assert _rows(ingest.read_table(spark, tables, "movies")) == _rows(
        latest.movies_table(valid).select(*ingest.COLUMNS["movies"]))
    assert _rows(ingest.read_table(spark, tables, "ratings")) == _rows(
        latest.ratings_table(valid).select(*ingest.COLUMNS["ratings"]))
    assert ingest.compact(spark, tables, "users") == 2
    assert ingest.compact(spark, tables, "users") == 2
    assert _rows(ingest.read_table(spark, tables, "users")) == _rows(
        latest.users_table(valid).select(*ingest.COLUMNS["users"]))


def test_top_movies_restart_counts_every_message_once(spark):
    src = tempfile.mkdtemp(prefix="feed-src-")
    folder = tempfile.mkdtemp(prefix="top-movies-")
    whole = _write_parts(spark, src, [(0, 4000)])
    jobs.track_top_movies(spark, src, folder, max_files_per_trigger=1)
    _write_parts(spark, src, [(4000, 8000), (8000, 1 << 40)])
    jobs.track_top_movies(spark, src, folder, max_files_per_trigger=1)
    got = [tuple(r) for r in jobs.read_top_movies(spark, folder, 10).orderBy("rank").collect()]
    valid = feed_source.valid_messages(whole)
    want = (valid.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("a"))
            .orderBy(F.col("n").desc(), "movieId").limit(10).collect())
    assert [(g[1], g[2]) for g in got] == [(w["movieId"], w["n"]) for w in want]
    assert all(abs(g[3] - w["a"]) < 1e-9 for g, w in zip(got, want))
    assert [g[0] for g in got] == list(range(1, 11))


def _hourly(valid):
    timed = valid.where(F.col("timestamp").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("timestamp"))
    return {r["window_start"]: (r["n"], r["a"]) for r in
            timed.groupBy(F.window("event_time", "1 hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("a"))
            .select(F.col("window.start").alias("window_start"), "n", "a").collect()}


def test_rating_windows_count_every_message_however_the_feed_is_cut(spark):
    for bounds in ([(0, 1 << 40)], [(5000, 7500), (0, 2500), (7500, 1 << 40), (2500, 5000)]):
        src = tempfile.mkdtemp(prefix="feed-src-")
        folder = tempfile.mkdtemp(prefix="windows-")
        whole = _write_parts(spark, src, bounds)
        jobs.track_rating_windows(spark, src, folder, max_files_per_trigger=1)
        got = {r["window_start"]: r for r in jobs.read_rating_windows(spark, folder).collect()}
        want = _hourly(feed_source.valid_messages(whole))
        assert {k: r["n_ratings"] for k, r in got.items()} == {k: n for k, (n, _) in want.items()}
        assert all(abs(got[k]["avg_rating"] - a) < 1e-9 for k, (_, a) in want.items())


def test_stream_jobs_on_an_empty_feed(spark):
    root = tempfile.mkdtemp(prefix="empty-root-")
    whole = spark.read.parquet(data_dir("odd") + "/feed_messages.parquet")
    whole.limit(0).write.parquet(root + "/feed_messages.parquet")
    assert jobs.stream_top_movies(spark, root).count() == 0
    assert jobs.ratings_per_hour(spark, root).count() == 0
    assert jobs.consume_feed(spark, root).count() == 0
    assert {r["table_name"]: r["n_rows"] for r in jobs.fan_out(spark, root).collect()} == {
        "movies": 0, "users": 0, "ratings": 0, "all_in_one": 0}
    # No batch at all: the tables still read back, empty, with their columns.
    never = ingest.FeedTables(tempfile.mkdtemp(prefix="never-"))
    for name in ingest.TABLES:
        assert ingest.read_table(spark, never, name).columns == ingest.COLUMNS[name]
    assert ingest.read_quarantine(spark, never).count() == 0


def test_topic_tables_do_not_depend_on_the_cut(spark):
    src = tempfile.mkdtemp(prefix="topic-src-")
    tables = ingest.FeedTables(tempfile.mkdtemp(prefix="topic-tables-"), feed_source.TOPIC_POSITION)
    assert ingest.read_table(spark, tables, "ratings").count() == 0
    whole = spark.read.parquet(data_dir("odd") + "/topic_records.parquet")
    for part in (2, 0, 1):  # older records come after newer ones, and the stream restarts between parts
        whole.where(F.col("record_no") % 3 == part).coalesce(1).write.mode("append").parquet(src)
        ingest.ingest_available(feed_source.read_topic_stream(spark, src), tables)
    valid = feed_source.valid_messages(feed_source.topic_messages(whole))
    for name, want in ingest._batch_outputs(valid).items():
        assert _rows(ingest.read_table(spark, tables, name)) == _rows(want.select(*ingest.COLUMNS[name]))
    assert ingest.read_quarantine(spark, tables).count() + valid.count() == whole.count()


def test_broker_rows_keep_partition_offset_and_time(spark):
    raw = spark.sql("""SELECT CAST('key' AS BINARY) AS key, CAST('{}' AS BINARY) AS value, 'films' AS topic,
                              3 AS partition, 7L AS offset, timestamp'2024-10-01 00:00:00' AS timestamp""")
    row = feed_source.topic_messages(feed_source.kafka_records(raw)).first()
    assert (row.msg_offset.topic_partition, row.msg_offset.topic_offset, row.msg_key, row.msg_value) == (3, 7, "key", "{}")
    assert row.msg_offset.append_ts.isoformat().startswith("2024-")
