"""Data-quality profile of the reported series.

Before trusting the smoothed totals, a data team wants to know, per series,
how much of it is repeated, restated or missing, and how much the outlier
filter will delete. ``series_profile`` answers that with grouped aggregates
only: rows are first collapsed to distinct rows with their multiplicity (so a
large group of copies becomes one row with a count), then rolled up to days
and to series. All steps follow a single exchange that brings series together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.operators.keys import broadcast_row_limit, by_series, join_on_keys
from panelkit.operators.outliers import series_stats


def series_profile(
    df: DataFrame,
    keys: Sequence[str] = presets.SERIES_KEYS,
    time: str = presets.DATE_COLUMN,
    value: str = presets.CASES_COLUMN,
    limit: float = presets.OUTLIER_LIMIT,
) -> DataFrame:
    """One row per series with counts of its rows, days and dirt.

    Columns: the keys, ``rows``, ``days`` (distinct non-NULL dates),
    ``first_day``, ``last_day``, ``null_values`` (rows with a NULL value),
    ``repeated_rows`` (rows identical to another row of the series, beyond the
    first), ``restated_days`` (days whose rows disagree on the value),
    ``outlier_rows`` (rows the per-series z-score filter removes, NULL scores
    included) and ``kept_rows``.
    """
    keys = list(keys)
    spark = df.sparkSession
    stats = series_stats(df, keys, value).select(*keys, "_mean", "_std")
    small = stats.count() <= broadcast_row_limit(spark)
    rows = by_series(df, keys, df.count())
    if small:
        scored = join_on_keys(rows, stats, keys, "inner", broadcast_right=True)
    else:
        series = Window.partitionBy(*keys)
        scored = rows.withColumns({"_mean": F.avg(value).over(series), "_std": F.stddev_samp(value).over(series)})
    z = F.try_divide(F.col(value) - F.col("_mean"), F.col("_std"))
    scored = scored.withColumn("_kept", F.coalesce(F.abs(z) < limit, F.lit(False)))
    copies = scored.groupBy(*df.columns, "_kept").agg(F.count(F.lit(1)).alias("_copies"))

    days = copies.groupBy(*keys, time).agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeated"),
        F.sum(F.when(F.col(value).isNull(), F.col("_copies")).otherwise(0)).alias("_nulls"),
        F.sum(F.when(F.col("_kept"), F.col("_copies")).otherwise(0)).alias("_kept_rows"),
        F.countDistinct(F.col(value)).alias("_values"),
        F.max(F.col(value).isNull().cast("int")).alias("_has_null"),
    )
    restated = (F.col("_values") + F.col("_has_null")) > 1
    return days.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.count(time).alias("days"),
        F.min(time).alias("first_day"),
        F.max(time).alias("last_day"),
        F.sum("_nulls").alias("null_values"),
        F.sum("_repeated").alias("repeated_rows"),
        F.count(F.when(restated & F.col(time).isNotNull(), 1)).alias("restated_days"),
        (F.sum("_rows") - F.sum("_kept_rows")).alias("outlier_rows"),
        F.sum("_kept_rows").alias("kept_rows"),
    )
