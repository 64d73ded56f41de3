"""Dense row numbers in a given order, without a single-partition window.

``row_number() over (order by x)`` moves every row into one task, and
``row_number() over (partition by key order by x)`` moves every row of a hot
key into one task. Both break on large or skewed data. ``number_rows`` gets
the same numbers in three distributed steps:

1. cut the order column into blocks of ``block`` consecutive values and count
   rows per (key, block) - a partially aggregated group-by;
2. turn the counts into running offsets per key with a window over the
   small count table (one row per key and block);
3. join the offsets back on (key, block) and add the row number inside the
   block, a window whose partitions hold at most ``block`` rows when the
   order column is unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def number_rows(df: DataFrame, order_col: str, by: Sequence[str] = (), name: str = "ordinal",
                start: int = 1, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: start, start+1, ... within each ``by`` group in ``order_col`` order.

    ``order_col`` must be numeric and unique within a group (a line number,
    offset or id); null group keys form one group of their own.
    """
    by = list(by)
    blk, off, cnt = "_nr_block", "_nr_offset", "_nr_count"
    keyed = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)))
    counts = keyed.groupBy(*by, blk).agg(F.count(F.lit(1)).alias(cnt))
    running = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, blk, F.coalesce(F.sum(cnt).over(running), F.lit(0)).alias(off))
    if by:
        o = offsets.alias("_nr_o")
        k = keyed.alias("_nr_k")
        cond = [F.col(f"_nr_k.{c}").eqNullSafe(F.col(f"_nr_o.{c}")) for c in by + [blk]]
        joined = k.join(o, cond, "inner").select("_nr_k.*", F.col(f"_nr_o.{off}"))
    else:
        joined = keyed.join(offsets, [blk], "inner")
    inner = Window.partitionBy(*by, blk).orderBy(order_col)
    numbered = joined.withColumn(
        name, F.col(off) + F.row_number().over(inner) + F.lit(start - 1))
    return numbered.drop(blk, off)


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str = "prior_max",
                       block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the greatest ``value_col`` among rows earlier in ``order_col`` order.

    Same three steps as ``number_rows``: a per-block maximum (partial
    aggregation), the maximum of all earlier blocks (window over the small
    block table), and a running maximum inside each block. The first row
    gets null.
    """
    blk, prev = "_rm_block", "_rm_prev"
    keyed = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)))
    per_block = keyed.groupBy(blk).agg(F.max(value_col).alias("_rm_max"))
    earlier = Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(blk, F.max("_rm_max").over(earlier).alias(prev))
    inside = Window.partitionBy(blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    joined = keyed.join(offsets, [blk], "inner")
    return (joined.withColumn(name, F.greatest(F.col(prev), F.max(value_col).over(inside)))
            .drop(blk, prev))


def last_known(df: DataFrame, by: Sequence[str], order: str, value: Column, name: str, before: bool = False,
               block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the ``by`` group up to each row, in ``order``.

    With ``before``, the row's own value doesn't count. Rows are looked at in
    blocks of ``order``, whose last values are then handed on, so a frequent
    key's rows spread over many tasks. The keys must not be null; rows of equal
    ``order`` come in any order.
    """
    blk, at, carried = "_lk_block", "_lk_value", "_lk_carried"
    keyed = df.withColumns({blk: F.floor(F.col(order) / F.lit(block)), at: value})
    lasts = keyed.groupBy(*by, blk).agg(F.max_by(at, F.when(F.col(at).isNotNull(), F.col(order))).alias(at))
    earlier = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    handed_on = lasts.select(*by, blk, F.last(at, ignorenulls=True).over(earlier).alias(carried))
    inside = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    return (keyed.join(handed_on, [*by, blk])
            .withColumn(name, F.coalesce(F.last(at, ignorenulls=True).over(inside), F.col(carried)))
            .drop(blk, at, carried))
