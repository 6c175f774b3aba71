"""Helpers for series keys: NULL-safe joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def conf_int(spark: SparkSession, name: str, default: int) -> int:
    """Integer tuning knob read from the session (``spark.panelkit.*``)."""
    return int(spark.conf.get(f"spark.panelkit.{name}", str(default)))


def broadcast_row_limit(spark: SparkSession) -> int:
    """Largest small side, in rows, that is shipped to every task instead of shuffled.

    The default, 250,000 rows of series statistics, is about 25 MB per executor.
    """
    return conf_int(spark, "broadcastRows", 250_000)


#: Most rows that a task takes of many series; a window or an aggregate holds them in about 200 MB.
ROWS_PER_TASK = 500_000
#: Where tasks get more than that to save memory elsewhere: rows of few columns, and of many.
MOST_ROWS_PER_TASK, MOST_WIDE_ROWS_PER_TASK = 5_000_000, 1_000_000


def task_count(df: DataFrame, rows: int, held: bool = True) -> int:
    """How many tasks the ``rows`` rows of ``df`` ask for when they are exchanged.

    Reports compress so well that tasks cut by their size in bytes would hold
    many millions of rows, the more the longer the panel. Up to a number of tasks
    that Spark's settings name, rows go straight to the files of the shuffle; for
    more, a task first holds all rows that it read. That number is only exceeded
    once each task would have more rows than it can take, and never if rows only
    pass through the tasks (``held`` is false).
    """
    context = df.sparkSession.sparkContext
    straight = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    most = MOST_ROWS_PER_TASK if len(df.columns) <= 10 else MOST_WIDE_ROWS_PER_TASK
    return max(min(rows // ROWS_PER_TASK + 1, straight), rows // most + 1 if held else 1, context.defaultParallelism)


def by_series(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """The ``rows`` rows of ``df`` with each series in one task, in as many tasks as their number asks for."""
    return df.repartition(task_count(df, rows), *keys)


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_right: bool = False,
) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (state rows have no municipio).

    The right side's key columns are dropped from the result. With
    ``broadcast_right`` the right side is hinted for a broadcast hash join; the
    caller must have checked its size.
    """
    renamed = {k: f"__rk_{i}" for i, k in enumerate(keys)}
    r = right.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        *[F.col(c) for c in right.columns if c not in renamed],
    )
    if broadcast_right:
        r = F.broadcast(r)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    out = left.join(r, on=cond, how=how)
    if how in ("left_semi", "leftsemi", "left_anti", "leftanti"):
        return out
    return out.drop(*renamed.values())
