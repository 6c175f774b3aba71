"""Named queries over a folder of panel tables.

Each function takes a session and a folder holding ``case_reports.parquet``
(and, for some, ``report_revisions.parquet``) and returns a DataFrame. They
are thin compositions of the library's operators and jobs, one per question a
user of the panel asks. Queries that write layer tables put them in a fresh
folder under the session's shared checkpoint folder.

Queries whose one place and cut-off date are parameters use, by default, the
municipality with the most municipal rows (ties to the least name by code
point) and 2021-01-01.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.functions import calendar
from panelkit.operators import (
    hierarchy,
    level_shifts as shifts,
    outbreaks,
    outliers,
    quality,
    reports,
    reproduction,
    sequence,
    shaping,
)
from panelkit.operators.smoothing import smooth_series as _smooth_series
from panelkit.plans import layers
from panelkit.runtime import scratch_path
from panelkit.sources import fs
from panelkit.sources.tables import read_parquet

DEFAULT_CUTOFF = _dt.date(2021, 1, 1)
PREVIEW_FIRST = ("estado", "municipio", "data", "casos_novos")


def case_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_parquet(spark, fs.join(sf_dir, "case_reports.parquet"))


def _normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    return shaping.normalize(case_reports(spark, sf_dir))


def _silver_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """smooth_series over the normalised reports (no calendar columns)."""
    return _smooth_series(_normalized(spark, sf_dir))


#: What the totals by region and state depend on.
_TOTALS_VIEW = ("regiao", "coduf", "estado", "municipio", "data", "casos_novos")


def _smoothed_for_totals(bronze: DataFrame) -> DataFrame:
    """Smoothed rows with only the columns that totals need, so that no other is read or shuffled."""
    return _smooth_series(shaping.normalize(bronze).select(*_TOTALS_VIEW))


def _focus(df: DataFrame):
    """The default place of the single-place queries, as a scalar subquery."""
    return shaping.most_reported(df)


# --- scans, filters, sorts ---------------------------------------------------


def parquet_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored panel as it is."""
    return case_reports(spark, sf_dir)


def drop_unused(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The panel without the two columns the analysis never uses."""
    return shaping.drop_columns(case_reports(spark, sf_dir))


def municipal_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows that name a municipality (no state or country subtotals)."""
    return shaping.municipal_rows(case_reports(spark, sf_dir))


def series_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One place's rows, by exact name in any state, before the cut-off date."""
    df = case_reports(spark, sf_dir)
    return shaping.series_slice(df, _focus(df), DEFAULT_CUTOFF)


def sorted_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole panel sorted by state, then date, NULLs first."""
    return shaping.sorted_rows(case_reports(spark, sf_dir), ["estado", "data"])


def preview_rows(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """The first n rows in a fixed order (state, place, date, value, then the rest)."""
    return shaping.preview_rows(case_reports(spark, sf_dir), n, PREVIEW_FIRST)


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All rows, and the rows that name a municipality."""
    return reports.row_counts(case_reports(spark, sf_dir))


# --- calendar features -------------------------------------------------------


def _one_feature(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    df = case_reports(spark, sf_dir).select(presets.DATE_COLUMN)
    return calendar.add_feature(df, name)


def calendar_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each report date with its year."""
    return _one_feature(spark, sf_dir, "ano")


def month_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each report date with its English month name."""
    return _one_feature(spark, sf_dir, "mes")


def month_number(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each report date with its month number."""
    return _one_feature(spark, sf_dir, "mes_numerico")


def month_name_pt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each report date with its Portuguese month name."""
    return _one_feature(spark, sf_dir, "mes_traduzido")


def weekday_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each report date with its English weekday name."""
    return _one_feature(spark, sf_dir, "dia_semana")


def weekday_name_pt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each report date with its Portuguese weekday name."""
    return _one_feature(spark, sf_dir, "dia_semana_traduzido")


def weekday_number(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each report date with its weekday number, Sunday as 0."""
    return _one_feature(spark, sf_dir, "dia_semana_numerico")


def season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each report date with its southern-hemisphere season."""
    return _one_feature(spark, sf_dir, "estacao")


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each report date with all eight calendar columns."""
    df = case_reports(spark, sf_dir).select(presets.DATE_COLUMN)
    return calendar.add_calendar_features(df)


def enriched_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalised rows with the calendar columns appended, nothing removed."""
    return layers.enrich(case_reports(spark, sf_dir))


# --- series operators --------------------------------------------------------


def zscore_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows within one deviation of their own series' mean, with the score."""
    return outliers.zscore_filter(_normalized(spark, sf_dir))


def zscore_filter_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows within one deviation of the whole panel's mean, with the score."""
    return outliers.zscore_filter_global(_normalized(spark, sf_dir))


def trailing_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row with the mean of its series' seven preceding rows."""
    return sequence.trailing_mean(
        _normalized(spark, sf_dir), presets.SERIES_KEYS, presets.DATE_COLUMN, presets.CASES_COLUMN
    )


def trailing_mean_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row with the mean of the seven preceding rows of the whole panel as one series."""
    df = _normalized(spark, sf_dir)
    order = sequence.tie_break_order(df, ["data", "estado", "municipio", "casos_novos"])
    return sequence.smooth(df, [], order, presets.CASES_COLUMN, presets.TRAILING_ROWS, count=df.count())


def running_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row with its trailing mean and the series' running total of it."""
    return sequence.trailing_mean(
        _normalized(spark, sf_dir),
        presets.SERIES_KEYS,
        presets.DATE_COLUMN,
        presets.CASES_COLUMN,
        total=presets.SMOOTHED_TOTAL_COLUMN,
    )


def smooth_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver rows without calendar columns: outliers out, smoothed, running total."""
    return _silver_rows(spark, sf_dir)


# --- reports -----------------------------------------------------------------


def region_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smoothed new cases by region, each row truncated before summing."""
    return reports.region_totals(_smoothed_for_totals(case_reports(spark, sf_dir)))


def state_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smoothed new cases by state code and state, untruncated."""
    return reports.state_totals(_smoothed_for_totals(case_reports(spark, sf_dir)))


def monthly_region_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smoothed new cases by region and calendar month, each row truncated."""
    smoothed = _smoothed_for_totals(case_reports(spark, sf_dir))
    return reports.monthly_region_totals(calendar.add_calendar_features(smoothed))


def municipal_region_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Region totals over municipal rows only (no subtotals counted twice)."""
    rows = shaping.municipal_rows(case_reports(spark, sf_dir))
    return reports.region_totals(_smoothed_for_totals(rows))


def municipal_state_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State totals over municipal rows only."""
    rows = shaping.municipal_rows(case_reports(spark, sf_dir))
    return reports.state_totals(_smoothed_for_totals(rows))


def chart_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The focus place's line chart: mean new cases per date before the cut-off."""
    df = case_reports(spark, sf_dir)
    part = shaping.series_slice(shaping.normalize(df), _focus(df), DEFAULT_CUTOFF)
    return reports.chart_series(part)


# --- single-place studies ----------------------------------------------------

_SLICE_VIEW = ("estado", "municipio", "data", "casos_novos")


def _focus_history(df: DataFrame) -> DataFrame:
    """All rows of the focus place. Its name is part of the series key, so whole series remain."""
    return shaping.normalize(df).select(*_SLICE_VIEW).where(F.col("municipio") == _focus(df))


def zscore_then_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The focus place's rows kept by the full-history per-series filter."""
    df = case_reports(spark, sf_dir)
    scored = outliers.zscore_filter(_focus_history(df))
    return shaping.series_slice(scored, _focus(df), DEFAULT_CUTOFF).select(*_SLICE_VIEW, "z_score")


def smooth_then_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The focus place's full-history silver values before the cut-off."""
    df = case_reports(spark, sf_dir)
    silver = _smooth_series(_focus_history(df))
    return shaping.series_slice(silver, _focus(df), DEFAULT_CUTOFF).select(
        *_SLICE_VIEW, "z_score", presets.SMOOTHED_COLUMN, presets.SMOOTHED_TOTAL_COLUMN
    )


def smoothed_chart_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The focus place's smoothed line: mean smoothed value per date."""
    return reports.chart_series(smooth_then_slice(spark, sf_dir), presets.SMOOTHED_COLUMN)


def filtered_chart_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The focus place's line after removing outliers within the slice."""
    df = case_reports(spark, sf_dir)
    part = shaping.series_slice(shaping.normalize(df), _focus(df), DEFAULT_CUTOFF)
    kept = outliers.zscore_filter_global(part.select(*_SLICE_VIEW), array_out=None)
    return reports.chart_series(kept)


def single_series_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The focus place before the cut-off, filtered and smoothed as one series."""
    df = case_reports(spark, sf_dir)
    return layers.single_series(df, _focus(df), DEFAULT_CUTOFF)


# --- layer jobs over the stored panel ----------------------------------------


def silver_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver from the stored bronze panel into a fresh folder; return its rows."""
    silver = layers.silver_job(spark, fs.join(sf_dir, "case_reports.parquet"), scratch_path(spark, "silver"))
    return spark.read.parquet(silver)


def gold_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver then gold from the stored bronze panel; return cases_per_region."""
    work = scratch_path(spark, "layers")
    silver = layers.silver_job(spark, fs.join(sf_dir, "case_reports.parquet"), fs.join(work, "silver"))
    layers.gold_job(spark, silver, fs.join(work, "gold") + "/")
    return layers.read_region_totals(spark, fs.join(work, "gold"))


# --- localities --------------------------------------------------------------


def coherent_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected new cases of municipalities, states and the country, which add up."""
    return hierarchy.coherent_forecast(case_reports(spark, sf_dir), DEFAULT_CUTOFF)


# --- course of the epidemic ---------------------------------------------------


# --- panel health ------------------------------------------------------------


def series_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-series rows, days, NULL values, repeats, restatements and outlier removals."""
    return quality.series_profile(_normalized(spark, sf_dir))


def delivery_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the next delivery moves each region's smoothed total.

    Region totals over the panel as stored, and over the panel with the next
    delivery's rows added (nothing deduplicated), side by side with their
    difference. A region present on one side only has NULL on the other.
    """
    stored = case_reports(spark, sf_dir)
    grown = stored.unionByName(read_parquet(spark, fs.join(sf_dir, "report_revisions.parquet")))
    before = reports.region_totals(_smoothed_for_totals(stored)).withColumnRenamed("total_casos", "total_before")
    after = reports.region_totals(_smoothed_for_totals(grown)).withColumnRenamed("total_casos", "total_after")
    both = before.join(after, before["regiao"].eqNullSafe(after["regiao"]), "full_outer")
    return both.select(
        F.coalesce(before["regiao"], after["regiao"]).alias("regiao"),
        "total_before",
        "total_after",
        (F.coalesce(F.col("total_after"), F.lit(0)) - F.coalesce(F.col("total_before"), F.lit(0))).alias("change"),
    ).orderBy(F.col("regiao").asc_nulls_first())
