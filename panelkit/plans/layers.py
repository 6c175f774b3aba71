"""The three layers of the panel and the jobs that rebuild them.

* bronze: landing files, unchanged apart from parsing, in a path table;
* silver: bronze normalised, enriched with calendar features, cleared of
  outliers per series, smoothed, with rebuilt running totals;
* gold: smoothed case totals by region and by state.

Every job replaces its output table in full, so a rerun after a failure gives
the same table. The transforms are plain DataFrame -> DataFrame functions; the
jobs only add reading and writing.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit import presets
from panelkit.functions.calendar import add_calendar_features
from panelkit.operators import localities, reports, shaping
from panelkit.operators.outliers import zscore_filter_global
from panelkit.operators.sequence import smooth, tie_break_order
from panelkit.operators.smoothing import smooth_series
from panelkit.runtime import materialize, scratch_removed
from panelkit.sources import fs
from panelkit.sources.landing import parse_landing, readable, rejected
from panelkit.sources.tables import append_once, check_schema, read_table, table_exists, write_table

log = logging.getLogger(__name__)

SILVER_TAIL = ("z_score", presets.SMOOTHED_COLUMN, presets.SMOOTHED_TOTAL_COLUMN)
GOLD_TABLES = ("cases_per_region", "cases_per_state")


# --- transforms --------------------------------------------------------------


def enrich(bronze: DataFrame) -> DataFrame:
    """Drop unused columns, normalise names and append the calendar features."""
    return add_calendar_features(shaping.normalize(bronze))


def silver_transform(bronze: DataFrame) -> DataFrame:
    """Bronze rows -> silver rows (26 columns for the panel's 17 bronze columns).

    The calendar columns depend on the date alone, so they are added after the
    smoothing: the shuffle and sort then carry only the bronze columns, and the
    final projection puts the calendar columns before the smoothing columns.
    """
    normalized = shaping.normalize(bronze)
    smoothed = add_calendar_features(smooth_series(normalized))
    return smoothed.select(*normalized.columns, *presets.CALENDAR_COLUMNS, *SILVER_TAIL)


def single_series(
    df: DataFrame,
    name: str | Column,
    before: str | _dt.date | Column,
    n: int = presets.TRAILING_ROWS,
    limit: float = presets.OUTLIER_LIMIT,
) -> DataFrame:
    """Study one place before a cut-off: slice, global outlier filter, one-series smoothing.

    The slice is scored with one mean and deviation of its own (so slicing
    before scoring matters), NULL values are dropped, a zero deviation scores
    0, and the survivors are smoothed in date order as a single series.
    """
    part = shaping.series_slice(shaping.normalize(df), name, before)
    part = part.select("estado", "municipio", presets.DATE_COLUMN, presets.CASES_COLUMN)
    scored = zscore_filter_global(part, presets.CASES_COLUMN, limit)
    order = tie_break_order(scored, [presets.DATE_COLUMN, presets.CASES_COLUMN])
    return smooth(scored, [], order, presets.CASES_COLUMN, n, presets.SMOOTHED_COLUMN)


# --- jobs --------------------------------------------------------------------


def record_rejects(parsed: DataFrame, bronze_path: str, fmt: str = "parquet", found: bool = True) -> None:
    """Store the lines that could not be read beside bronze, in place of those of an earlier load."""
    spark, path = parsed.sparkSession, f"{bronze_path.rstrip('/')}_rejects"
    if found or table_exists(spark, path):
        write_table(rejected(parsed), path, "overwrite", fmt)


@scratch_removed()
def bronze_job(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    fmt: str = "parquet",
    schema: StructType = presets.PANEL_SCHEMA,
    **options,
) -> str:
    """Land every CSV file of ``landing_path`` in the bronze table, replacing it.

    Headers are validated before writing, so a bad landing set leaves bronze
    untouched. Lines that cannot be read are counted during the write and, if
    there are any, written with their text to ``<bronze_path>_rejects``. Pass
    ``presets.EXPORT_SCHEMA`` for files under the export's own column names,
    which silver then normalises. ``options`` are those of ``parse_landing``,
    such as ``skip_wrong_files`` to set files with a wrong header aside too.
    """
    parsed = parse_landing(spark, landing_path, schema, **options)
    seen = Observation()
    counted = parsed.observe(seen, F.count_if(F.col("_reason").isNotNull()).alias("rejected"))
    write_table(readable(counted), bronze_path, "overwrite", fmt)
    if seen.get["rejected"]:
        log.warning("%s landing line(s) could not be read", seen.get["rejected"])
    record_rejects(parsed, bronze_path, fmt, found=bool(seen.get["rejected"]))
    return bronze_path


@scratch_removed()
def silver_job(spark: SparkSession, bronze_path: str, silver_path: str, fmt: str = "parquet") -> str:
    """Rebuild silver in full from bronze, whether a batch or the stream filled it."""
    bronze = read_table(spark, bronze_path, fmt).drop("batch_id")  # the stream's folder name, not a column of the panel
    write_table(silver_transform(bronze), silver_path, "overwrite", fmt)
    return silver_path


def gold_paths(gold_path: str) -> dict[str, str]:
    """Paths of the two gold tables; the folder may end with a slash or not."""
    return {name: fs.join(gold_path, name) for name in GOLD_TABLES}


def gold_job(spark: SparkSession, silver_path: str, gold_path: str, fmt: str = "parquet") -> dict[str, str]:
    """Replace cases_per_region and cases_per_state from silver.

    Both read only the columns they need from silver, so the two scans are
    narrow; each table is replaced independently.
    """
    silver = read_table(spark, silver_path, fmt)
    paths = gold_paths(gold_path)
    write_table(reports.region_totals(silver), paths["cases_per_region"], "overwrite", fmt)
    write_table(reports.state_totals(silver), paths["cases_per_state"], "overwrite", fmt)
    return paths


def read_region_totals(spark: SparkSession, gold_path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, gold_paths(gold_path)["cases_per_region"], fmt).orderBy(
        F.col(presets.REGION_COLUMN).asc_nulls_first()
    )


def read_state_totals(spark: SparkSession, gold_path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, gold_paths(gold_path)["cases_per_state"], fmt).orderBy(
        *[F.col(k).asc_nulls_first() for k in presets.STATE_COLUMNS]
    )


def landing_to_gold(spark: SparkSession, landing_path: str, workspace: str, fmt: str = "parquet", **options) -> DataFrame:
    """Landing files -> bronze -> silver -> gold under ``workspace``; returns region totals.

    ``options`` are those of ``bronze_job``.
    """
    bronze = bronze_job(spark, landing_path, fs.join(workspace, "bronze"), fmt, **options)
    silver = silver_job(spark, bronze, fs.join(workspace, "silver"), fmt)
    gold_job(spark, silver, fs.join(workspace, "gold"), fmt)
    return read_region_totals(spark, fs.join(workspace, "gold"), fmt)


def export_to_gold(spark: SparkSession, export_path: str, workspace: str, fmt: str = "parquet") -> DataFrame:
    """Public export files -> bronze -> silver -> gold, whatever files or lines are damaged.

    Bronze keeps the export's column names. What cannot be read is in
    ``bronze_rejects`` with its text and reason. Returns region totals.
    """
    return landing_to_gold(
        spark, export_path, workspace, fmt, schema=presets.EXPORT_SCHEMA, any_case=True, skip_wrong_files=True
    )


def delivery_rebuild(
    spark: SparkSession,
    delivery: DataFrame,
    delivery_id: str,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Append a delivery to bronze once, then rebuild silver and gold in full.

    The delivery's columns and types must equal bronze's. Nothing is
    deduplicated: restated rows stand beside the rows they restate. Because
    outliers and smoothing use each series' whole history, older rows may
    change. Returns the new region totals.
    """
    append_once(delivery, bronze_path, delivery_id, fmt)
    silver_job(spark, bronze_path, silver_path, fmt)
    gold_job(spark, silver_path, gold_path, fmt)
    return read_region_totals(spark, gold_path, fmt)


@scratch_removed()
def merge_delivery(spark: SparkSession, delivery: DataFrame, bronze_path: str, fmt: str = "parquet") -> str:
    """Replace bronze with its rows merged with a delivery that restates some days.

    The delivery's columns and types must equal bronze's. The merged rows are
    first written in full to the checkpoint folder, so bronze is only touched
    once the merge has succeeded.
    """
    stored = read_table(spark, bronze_path, fmt)
    check_schema(delivery.schema, stored.schema)
    merged = materialize(localities.merge_delivery(stored, delivery), "merged-bronze")
    write_table(merged, bronze_path, "overwrite", fmt, keeps_deliveries=True)
    return bronze_path
