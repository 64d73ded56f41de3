"""The shared work folder comes from the session's settings."""

from __future__ import annotations

from reelflow.session import checkpoint_root, materialize, new_run_folder, run_concurrently


def test_configured_checkpoint_folder_is_used(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job/")


def test_materialize_round_trips_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    assert sorted(materialize(df, "test_materialize").collect()) == sorted(df.collect())


def test_run_concurrently_returns_results_in_order():
    assert run_concurrently(lambda: 1, lambda: 2, lambda: 3) == [1, 2, 3]
