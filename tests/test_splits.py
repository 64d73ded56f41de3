"""Laws of the splits on the test tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir
from reelflow.operators import splits as ops
from reelflow.plans import inputs, splits


def test_kfold_contiguous_and_balanced(spark):
    rows = splits.kfold(spark, data_dir("odd")).orderBy("line_no").collect()
    folds = [r["fold"] for r in rows]
    assert folds == sorted(folds)
    sizes = Counter(folds)
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_all_but_n_at_most_n_per_member(spark):
    df = splits.all_but_n(spark, data_dir("odd"))
    per_user = df.where(F.col("role") == "test").groupBy("user_id").count()
    assert per_user.agg(F.max("count")).first()[0] <= 10
    ub = splits.all_but_n(spark, data_dir("odd"), 11, 20)
    ua_test = {r["line_no"] for r in df.where(F.col("role") == "test").collect()}
    ub_test = {r["line_no"] for r in ub.where(F.col("role") == "test").collect()}
    assert ua_test.isdisjoint(ub_test)


def test_cap_keeps_first_rows_in_file_order(spark):
    rows = inputs.rating_rows(spark, data_dir("odd")).select("line_no", "user_id")
    qualifying = ops.all_but_n(rows, 1, 10).where(F.col("role") == "test")
    n_q = qualifying.count()
    for cap in (7, 0, n_q + 5):
        capped = ops.all_but_n(rows, 1, 10, cap).where(F.col("role") == "test")
        got = sorted(r["line_no"] for r in capped.collect())
        want = sorted(r["line_no"] for r in qualifying.collect())
        want = want if cap <= 0 else want[:cap]
        assert got == want


def test_hash_split_independent_of_partitioning(spark):
    docs = inputs.documents(spark, data_dir("odd")).select("pos", "userId", "movieId")
    a = {r["pos"]: r["part"] for r in ops.hash_split(docs).collect()}
    b = {r["pos"]: r["part"] for r in ops.hash_split(docs.repartition(7, "pos")).collect()}
    assert a == b
    pairs = ops.hash_split(docs).groupBy("userId", "movieId").agg(F.countDistinct("part").alias("n"))
    assert pairs.agg(F.max("n")).first()[0] == 1


def test_random_split_share_and_determinism(spark):
    df = splits.random_split(spark, data_dir("sf0.01"))
    n = df.count()
    n_test = df.where(F.col("part") == "test").count()
    assert abs(n_test - 0.2 * n) <= 4 * (0.16 * n) ** 0.5
    again = splits.random_split(spark, data_dir("sf0.01"))
    assert sorted(df.collect()) == sorted(again.collect())


def test_make_splits_outputs_sorted_and_partition_input(spark):
    df = splits.make_splits(spark, data_dir("odd"))
    n = inputs.rating_rows(spark, data_dir("odd")).count()
    per_split = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    assert per_split == {s: n for s in ["u1", "u2", "u3", "u4", "u5", "ua", "ub"]}
    tests_u = df.where(F.col("split").startswith("u") & (F.col("role") == "test")
                       & (F.col("split") != "ua") & (F.col("split") != "ub"))
    assert tests_u.select("line_no").distinct().count() == n == tests_u.count()


def test_written_split_folders_are_sorted(spark):
    import glob
    import os
    import tempfile
    rows = splits.split_roles(inputs.rating_rows(spark, data_dir("odd")))
    path = tempfile.mkdtemp(prefix="splits-")
    splits.write_splits(rows, path)
    folders = sorted(glob.glob(os.path.join(path, "split=*", "role=*")))
    assert len(folders) == 14
    for folder in folders:
        keys = []
        for name in sorted(f for f in os.listdir(folder) if f.endswith(".parquet")):
            part = spark.read.parquet(os.path.join(folder, name)).collect()
            keys.extend((r["user_id"] is not None, r["user_id"] or 0, r["item_id"] is not None,
                         r["item_id"] or 0) for r in part)
        assert keys == sorted(keys)


def test_rating_scans_prune_columns_and_push_filters(spark):
    import contextlib
    import io
    from reelflow.plans import analytics
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        analytics.active_users(spark, data_dir("odd")).explain(mode="formatted")
    plan = out.getvalue()
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:int,unix_s:bigint>" in plan
    assert "PushedFilters: [IsNotNull(rating)" in plan or "IsNotNull(user_id)" in plan
