"""Report aggregates: gold totals, row counts and chart points.

All are grouped aggregates that Spark pre-aggregates map-side, so a hot group
(a large state or a busy date) adds no skew to the shuffle; the final sorts run
over the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import presets


def region_totals(
    silver: DataFrame,
    key: str = presets.REGION_COLUMN,
    value: str = presets.SMOOTHED_COLUMN,
    out: str = "total_casos",
) -> DataFrame:
    """Sum of each row's value truncated toward zero, by region, sorted by region.

    Each row is truncated before summing (2.7 -> 2, -3.5 -> -3), so this total
    need not agree with ``state_totals``. A NULL region is its own group.
    """
    return (
        silver.groupBy(key)
        .agg(F.sum(F.col(value).cast("long")).alias(out))
        .orderBy(F.col(key).asc_nulls_first())
    )


def monthly_region_totals(
    silver: DataFrame,
    key: str = presets.REGION_COLUMN,
    value: str = presets.SMOOTHED_COLUMN,
    out: str = "total_casos",
) -> DataFrame:
    """Region totals per calendar month, using the silver calendar columns.

    Each row is truncated toward zero before summing, as in ``region_totals``,
    so a region's months add up to its total. Rows with no date form their own
    group with NULL year and month.
    """
    keys = [key, "ano", "mes_numerico", "mes_traduzido"]
    return (
        silver.groupBy(*keys)
        .agg(F.sum(F.col(value).cast("long")).alias(out))
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys[:3]])
    )


def state_totals(
    silver: DataFrame,
    keys: Sequence[str] = presets.STATE_COLUMNS,
    value: str = presets.SMOOTHED_COLUMN,
    out: str = "total_casos",
) -> DataFrame:
    """Untruncated sum of the value by (state code, state), sorted by both keys."""
    return (
        silver.groupBy(*keys)
        .agg(F.sum(value).alias(out))
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    )


def row_counts(df: DataFrame, key: str = "municipio") -> DataFrame:
    """One row: all rows, and the rows whose ``key`` is not NULL, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(key).alias("municipal_rows"),
    )


def chart_series(
    df: DataFrame,
    value: str = presets.CASES_COLUMN,
    time: str = presets.DATE_COLUMN,
) -> DataFrame:
    """Points of a line chart: the mean of the non-NULL values per date, in date order.

    Repeated dates (copies, restatements, same-named places) are averaged in.
    """
    return (
        df.groupBy(time)
        .agg(F.avg(value).alias(value))
        .orderBy(F.col(time).asc_nulls_first())
    )
