"""Shards: limits, prefixes and odd rows."""

from __future__ import annotations

from collections import defaultdict

from reelflow.llm.sharding import assign_shards, write_shards


def sizes(rows):
    out = defaultdict(int)
    for r in rows:
        out[r.shard] += r.n_bytes
    return out


def test_every_shard_fits_and_no_split_is_needless(spark):
    df = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', int(id % 50)) AS text")
    rows = assign_shards(df, limit=5000).collect()
    by_shard = sizes(rows)
    assert len(rows) == 3000 and sum(by_shard.values()) == sum(i % 50 for i in range(3000))
    assert max(by_shard.values()) <= 5000
    for shard in by_shard:
        assert sum(n for s, n in by_shard.items() if s.startswith(shard[:-1])) > 5000


def test_hot_keys_large_texts_and_nulls(spark):
    rows = [(7, "x" * 100)] * 300 + [(None, None), (1, ""), (2, "y" * 9000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = assign_shards(df, limit=1000).collect()
    assert len(found) == 303
    assert all(n <= 1000 or n == 9000 for n in sizes(found).values())
    assert assign_shards(df.limit(0)).count() == 0


def test_written_shards(spark, tmp_path):
    df = spark.range(200).selectExpr("id AS doc_id", "'text' AS text", "1 AS extra")
    write_shards(df, str(tmp_path / "out"), limit=200)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 200 and back.select("shard").distinct().count() >= 4
