"""number_rows gives the same numbers as a plain row_number window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelflow.operators.ranking import number_rows


def _rows():
    # A hot key holding a third of the rows, a null key, and sparse order values.
    rows = []
    for i in range(1, 601):
        key = 7 if i % 3 == 0 else (None if i % 11 == 0 else i % 5)
        rows.append((i * 13 + (i % 4), key))
    return rows


def test_global_numbers_match_row_number(spark):
    df = spark.createDataFrame(_rows(), "o long, k long")
    got = {r["o"]: r["n"] for r in number_rows(df, "o", name="n", start=0, block=50).collect()}
    want = {r["o"]: r["n"] for r in
            df.withColumn("n", F.row_number().over(Window.orderBy("o")) - 1).collect()}
    assert got == want


def test_per_key_numbers_match_row_number_with_null_key(spark):
    df = spark.createDataFrame(_rows(), "o long, k long")
    got = {r["o"]: r["n"] for r in number_rows(df, "o", by=["k"], name="n", block=37).collect()}
    want = {r["o"]: r["n"] for r in
            df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("o"))).collect()}
    assert got == want


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "o long, k long")
    assert number_rows(df, "o", by=["k"]).count() == 0


def test_running_max_before_matches_window(spark):
    from reelflow.operators.ranking import running_max_before
    rows = [(i * 3 + 1, (i * 7919) % 1000 if i % 13 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "o long, v long")
    got = {r["o"]: r["m"] for r in running_max_before(df, "o", "v", name="m", block=41).collect()}
    w = Window.orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = {r["o"]: r["m"] for r in df.withColumn("m", F.max("v").over(w)).collect()}
    assert got == want
