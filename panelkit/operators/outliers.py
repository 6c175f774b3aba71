"""Outlier removal by z-score, per series or over the whole input.

Rows whose value lies one sample standard deviation or more from the mean are
deleted (the bound is strict). The per-series statistics are computed with a
grouped aggregate, which Spark combines map-side, so a series holding a large
share of all rows costs no more than any other; the small table of statistics
is then attached with a broadcast join when its size allows it, or by a window
over the series partitioning otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.operators.keys import broadcast_row_limit, join_on_keys


def series_stats(
    df: DataFrame,
    keys: Sequence[str] = presets.SERIES_KEYS,
    value: str = presets.CASES_COLUMN,
) -> DataFrame:
    """One row per series: row count, mean and sample deviation of ``value``.

    Reads only the key and value columns; partial aggregation keeps the shuffle
    to one small record per series and task.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg(value).alias("_mean"),
        F.stddev_samp(value).alias("_std"),
    )


def _score(value: str, mean: Column, std: Column) -> Column:
    # try_divide gives NULL for a zero deviation whether or not ANSI mode is on,
    # so constant series are dropped in both modes.
    return F.try_divide(F.col(value) - mean, std)


def zscore_with_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str] = presets.SERIES_KEYS,
    value: str = presets.CASES_COLUMN,
    limit: float = presets.OUTLIER_LIMIT,
    out: str = "z_score",
    broadcast_stats: bool = True,
) -> DataFrame:
    """Attach per-series statistics by a NULL-safe key join and keep |z| < limit."""
    small = stats.select(*keys, "_mean", "_std")
    # A series has one row of statistics: looking it up in a hash table saves sorting the rows.
    joined = join_on_keys(df, small if broadcast_stats else small.hint("shuffle_hash"), keys, "inner", broadcast_stats)
    scored = joined.withColumn(out, _score(value, F.col("_mean"), F.col("_std")))
    return scored.where(F.abs(F.col(out)) < limit).drop("_mean", "_std")


def zscore_windowed(
    df: DataFrame,
    keys: Sequence[str] = presets.SERIES_KEYS,
    value: str = presets.CASES_COLUMN,
    limit: float = presets.OUTLIER_LIMIT,
    out: str = "z_score",
    order: Sequence[Column] = (),
) -> DataFrame:
    """Per-series z-score with window aggregates over the series partitioning.

    Passing the same ``order`` as a later ordered window over the same keys
    lets both windows share one sort.
    """
    w = Window.partitionBy(*keys)
    if order:
        w = w.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scored = df.withColumn(out, _score(value, F.avg(value).over(w), F.stddev_samp(value).over(w)))
    return scored.where(F.abs(F.col(out)) < limit)


def zscore_filter(
    df: DataFrame,
    keys: Sequence[str] = presets.SERIES_KEYS,
    value: str = presets.CASES_COLUMN,
    limit: float = presets.OUTLIER_LIMIT,
    out: str = "z_score",
) -> DataFrame:
    """Score each value against its own series' mean and sample deviation.

    z = (v - mean) / stddev_samp over the series' non-NULL values, repeats
    counted. Rows with a NULL score (NULL value, one-value or constant series)
    or with |z| >= limit are removed.

    The statistics are one row per series, aggregated map-side. When that
    table is small enough it is broadcast, so the rows are never shuffled
    (counting it first costs a scan of the key and value columns only).
    Otherwise it is joined by a shuffle join, where adaptive execution splits
    the partitions of series that hold many rows.
    """
    spark = df.sparkSession
    stats = series_stats(df, keys, value)
    small = stats.count() <= broadcast_row_limit(spark)
    return zscore_with_stats(df, stats, keys, value, limit, out, broadcast_stats=small)


def zscore_filter_global(
    df: DataFrame,
    value: str = presets.CASES_COLUMN,
    limit: float = presets.OUTLIER_LIMIT,
    out: str = "z_score",
    array_out: str | None = "z_score_arr",
) -> DataFrame:
    """Score each value against one mean and sample deviation for the whole input.

    Rows with a NULL value are removed first. A zero or undefined deviation (a
    constant or one-row input) scores every row 0, so such input is kept, as a
    standard scaler would do. The statistics are a scalar subquery: one global
    aggregate that Spark computes before the row pass, with no shuffle of rows.
    ``array_out`` adds the one-element ``[z]`` vector form of the score.
    """
    present = df.where(F.col(value).isNotNull())
    st = present.select(
        F.struct(F.avg(value).alias("m"), F.stddev_samp(value).alias("s")).alias("st")
    ).scalar()
    mean, std = st.getField("m"), st.getField("s")
    z = F.when(std.isNull() | (std == 0), F.lit(0.0)).otherwise((F.col(value) - mean) / std)
    cols = {array_out: F.array(z)} if array_out else {}
    cols[out] = z
    return present.withColumns(cols).where(F.abs(F.col(out)) < limit)
