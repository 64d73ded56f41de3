"""Hours published once, retries left out, sittings and versions, however the feed is cut and restarted."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from reelflow.operators.history import sittings, versions, with_version_start
from reelflow.operators.ranking import last_known
from reelflow.sources.feed import valid_messages
from reelflow.streaming import event_time as jobs

HOUR, DELAY = 3_600_000, 6 * 3_600_000


@pytest.fixture(scope="module")
def whole(spark):
    return spark.read.parquet(data_dir("odd") + "/feed_messages.parquet").where("msg_offset < 6000")


def in_two_runs(whole, run):
    """Call ``run`` on the first half of the feed, then on all of it, in files of 1,500 messages; return what it gave."""
    source, given = tempfile.mkdtemp(prefix="feed-source-"), []
    for start in (0, 3000):
        for low in (start, start + 1500):
            whole.where(F.col("msg_offset").between(low, low + 1499)).coalesce(1).write.mode("append").parquet(source)
        given.append(run(source))
    return given


def test_hours_are_published_once(spark, whole):
    folder = tempfile.mkdtemp(prefix="hours-")

    def run(source):
        jobs.publish_hours(spark, source, folder, DELAY, max_files_per_trigger=1)
        return {r.hour: (r.n_messages, r.avg_rating) for r in spark.read.parquet(f"{folder}/hours").collect()}

    first, last = in_two_runs(whole, run)
    assert first and first.items() <= last.items() and len(first) < len(last)
    assert spark.read.parquet(f"{folder}/hours").count() == len(last)

    messages = valid_messages(whole).where("timestamp IS NOT NULL").orderBy("msg_offset").collect()
    newest, every, on_time = -1, Counter(), Counter()
    for m in messages:
        every[m.timestamp // HOUR] += 1
        on_time[m.timestamp // HOUR] += m.timestamp >= newest - DELAY
        newest = max(newest, m.timestamp)
    published = {int(hour.timestamp()) * 1000 // HOUR: n for hour, (n, _) in last.items()}
    final = {h for h in every if (h + 1) * HOUR <= newest - DELAY}
    assert {h for h in final if on_time[h]} <= set(published) <= final
    aside = Counter(r.timestamp // HOUR for r in spark.read.parquet(f"{folder}/set_aside").collect())
    assert aside and all(on_time[h] <= n and n + aside[h] == every[h] for h, n in published.items())


def test_retries_are_left_out(spark, whole):
    delay = 2 * 24 * 3600
    folder = tempfile.mkdtemp(prefix="log-")

    def run(source):
        jobs.log_new_messages(spark, source, folder, delay, max_files_per_trigger=1)
        return Counter(r.msg_offset for r in spark.read.parquet(f"{folder}/log").collect())

    first, last = in_two_runs(whole, run)
    assert first <= last and max(last.values()) == 1
    copies, newest, dropped = {}, None, 0
    kept = {r.msg_offset for r in valid_messages(whole).select("msg_offset").collect()}
    for m in whole.orderBy("msg_offset").collect():
        newest = max(newest or m.msg_ts, m.msg_ts)
        if m.msg_offset in kept:
            sent = copies.setdefault(m.msg_value, m.msg_ts) if m.msg_value in copies else None
            if sent is None:
                copies[m.msg_value] = m.msg_ts
                assert m.msg_offset in last
            elif (newest - sent).total_seconds() <= delay:
                dropped += 1
                assert m.msg_offset not in last
    assert dropped > 10 and set(last) <= kept

    batch = whole.where("msg_offset >= 4500")
    jobs.log_batch(batch, 3, folder, delay)
    assert Counter(r.msg_offset for r in spark.read.parquet(f"{folder}/log").collect()) == last


def test_sittings_do_not_depend_on_the_cut(spark, whole):
    folder = tempfile.mkdtemp(prefix="sittings-")

    def run(source):
        jobs.store_rating_times(spark, source, folder, max_files_per_trigger=1)
        return sorted(sittings(spark.read.parquet(f"{folder}/points")).collect())

    _, cut = in_two_runs(whole, run)
    points = valid_messages(whole).where("timestamp IS NOT NULL").select("userId", "movieId", "timestamp", F.lit(1).alias("n_messages"))
    assert cut == sorted(sittings(points).collect()) and sum(r.n_messages for r in cut) == points.count()


def test_sittings_at_the_limits(spark):
    top = 2 ** 63 - 1
    rows = [(1, 5, 0), (1, 5, 10), (1, 6, 20), (1, 5, 31), (2, 7, -top), (2, 7, top), (2, 7, top), (3, 8, 86_399_995), (3, 9, 86_400_004)]
    points = spark.createDataFrame([(*r, 1) for r in rows], "userId int, movieId int, timestamp bigint, n_messages bigint")
    assert sorted(tuple(r) for r in sittings(points, 10).collect()) == [
        (1, 0, 20, 3, 2), (1, 31, 31, 1, 1), (2, -top, -top, 1, 1), (2, top, top, 2, 1), (3, 86_399_995, 86_400_004, 2, 2)]
    assert sittings(points.limit(0)).isEmpty()


@pytest.mark.parametrize("before", [True, False])
def test_last_known_equals_one_window(spark, before):
    rows = spark.range(400).select((F.hash("id") % 3).alias("k"), F.col("id").alias("at"),
                                   F.when(F.hash("id", F.lit(1)) % 4 == 0, F.col("id")).alias("v"))
    got = last_known(rows, ["k"], "at", F.col("v"), "last", before, block=16)
    one = Window.partitionBy("k").orderBy("at").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    expected = rows.withColumn("last", F.last("v", ignorenulls=True).over(one))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_versions_return_to_earlier_values(spark):
    rows = [(1, 0, None, 1.0), (1, 1, "a", 2.0), (1, 2, None, None), (1, 3, "a", 4.0), (1, 4, "b", 5.0), (1, 5, "a", None), (2, 6, None, 1.0)]
    log = spark.createDataFrame(rows, "film int, msg_offset bigint, title string, rating double")
    marked = with_version_start(log, "film", ["title"], F.col("title").isNotNull())
    assert {r.msg_offset: r.from_offset for r in marked.collect()} == {0: None, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: None}
    assert sorted(tuple(r) for r in versions(marked, "film", ["title"]).collect()) == [
        (1, 1, "a", 1, 4, 3, 3.0), (1, 2, "b", 4, 5, 1, 5.0), (1, 3, "a", 5, None, 1, None)]
