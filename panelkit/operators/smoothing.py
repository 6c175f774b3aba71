"""The silver smoothing step: outliers out, trailing mean, running total.

``smooth_series`` runs the three steps with one pass over the rows for ordinary
series: the per-series statistics (computed beforehand as a small aggregate)
are broadcast to the rows, and the trailing mean and running total share one
shuffle on the series keys and one sort. Series above the hot-series threshold
are routed to the blocked strategy of ``panelkit.operators.sequence``, so no
single series can pin a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelkit import presets
from panelkit.operators.keys import broadcast_row_limit, join_on_keys, task_count
from panelkit.operators.outliers import series_stats, zscore_windowed, zscore_with_stats
from panelkit.operators.sequence import (
    ALL_HOT,
    blocked_smooth,
    count_series,
    hot_series,
    hot_series_rows,
    tie_break_order,
    trailing_mean,
    windowed_smooth,
)
from panelkit.operators.shaping import pack_columns


def smooth_series(
    df: DataFrame,
    keys: Sequence[str] = presets.SERIES_KEYS,
    time: str = presets.DATE_COLUMN,
    value: str = presets.CASES_COLUMN,
    limit: float = presets.OUTLIER_LIMIT,
    n: int = presets.TRAILING_ROWS,
    z: str = "z_score",
    smoothed: str = presets.SMOOTHED_COLUMN,
    total: str = presets.SMOOTHED_TOTAL_COLUMN,
) -> DataFrame:
    """Remove outliers per series, smooth the survivors, rebuild the running total.

    Output: the surviving rows with ``z``, ``smoothed`` and ``total`` appended.
    Rows tied on ``time`` within a series are ordered by the value and then by
    the other columns, so a rerun gives the same rows.
    """
    keys = list(keys)
    spark = df.sparkSession
    order = tie_break_order(df, [time, value], skip=keys)
    stats = series_stats(df, keys, value)
    threshold = hot_series_rows(df)
    n_series, n_hot, n_rows = count_series(stats, "_rows", threshold)
    small = n_series <= broadcast_row_limit(spark)
    hot = hot_series(stats, keys, "_rows", threshold, n_hot)

    def windowed(rows: DataFrame) -> DataFrame:
        # The exchange, the sort and every window copy the whole row.
        packed, columns = pack_columns(rows, [*keys, time, value])
        ties = tie_break_order(packed, [time, value], skip=keys)
        tasks = task_count(rows, n_rows)
        if small:
            scored = zscore_with_stats(packed, stats, keys, value, limit, z, broadcast_stats=True).repartition(tasks, *keys)
        else:
            scored = zscore_windowed(packed.repartition(tasks, *keys), keys, value, limit, z, order=ties)
        done = windowed_smooth(scored, keys, ties, value, n, smoothed, total)
        return done.select(*columns, z, smoothed, total)

    if hot is None:
        return windowed(df)
    if isinstance(hot, str) and hot == ALL_HOT:
        # More long series than can be listed in a broadcast: every series
        # takes the blocked strategy, with the statistics joined by a shuffle.
        joined = zscore_with_stats(df, stats, keys, value, limit, z, broadcast_stats=small)
        return blocked_smooth(joined, keys, order, value, n, smoothed, total, broadcast_pairs=False)
    cold = join_on_keys(df, hot, keys, "left_anti", broadcast_right=True)
    hot_rows = join_on_keys(df, hot, keys, "left_semi", broadcast_right=True)
    hot_stats = join_on_keys(stats, hot, keys, "left_semi", broadcast_right=True)
    hot_scored = zscore_with_stats(hot_rows, hot_stats, keys, value, limit, z, broadcast_stats=True)
    return windowed(cold).unionByName(blocked_smooth(hot_scored, keys, order, value, n, smoothed, total, broadcast_pairs=True))


def running_total(
    df: DataFrame,
    keys: Sequence[str] = presets.SERIES_KEYS,
    time: str = presets.DATE_COLUMN,
    value: str = presets.CASES_COLUMN,
    n: int = presets.TRAILING_ROWS,
    smoothed: str = presets.SMOOTHED_COLUMN,
    total: str = presets.SMOOTHED_TOTAL_COLUMN,
) -> DataFrame:
    """Trailing mean of every row, then the running sum of the smoothed values."""
    return trailing_mean(df, keys, time, value, n, smoothed, total)

