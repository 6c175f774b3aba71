"""Column shaping, row filters, sorts and previews.

All are single projections or filters on the caller's DataFrame, so Catalyst
prunes columns and pushes the filters down to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import presets


def drop_columns(df: DataFrame, names: Iterable[str] = presets.UNUSED_COLUMNS) -> DataFrame:
    """Remove the named columns, matching names without regard to case.

    Absent names are ignored; a column whose name only starts with a listed
    name is kept.
    """
    drop = {n.lower() for n in names}
    return df.select([df[f"`{c}`"] for c in df.columns if c.lower() not in drop])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = presets.RENAME_MAP) -> DataFrame:
    """Rename columns with a fixed map, matching old names without regard to case.

    Names in the map that are absent are ignored; other columns keep their
    names; order, values and types are unchanged.
    """
    lowered = {old.lower(): new for old, new in mapping.items()}
    return df.select(
        [df[f"`{c}`"].alias(lowered.get(c.lower(), c)) for c in df.columns]
    )


def pack_columns(df: DataFrame, apart: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with its columns but ``apart`` as fields of one, if they are many, and all its columns taken from that.

    Steps that only carry these columns along then copy one value for each row.
    It sorts as its fields would one after the other, and bears their names, so
    that plans still show what is moved.
    """
    rest = [c for c in df.columns if c not in apart]
    if len(rest) < 4:
        return df, [F.col(f"`{c}`") for c in df.columns]
    name = "+".join(rest)
    packed = df.select(*apart, F.struct(*[F.col(f"`{c}`") for c in rest]).alias(name))
    return packed, [F.col(f"`{name}`").getField(c).alias(c) if c in rest else F.col(f"`{c}`") for c in df.columns]


def daily_last(df: DataFrame, daily: Sequence[str] = presets.DAILY_COLUMNS) -> DataFrame:
    """``df`` with the columns that change from one report to the next side by side at the end.

    What a report repeats of the one before it is then one long stretch of bytes,
    which takes less room when rows are exchanged.
    """
    last = [c for c in daily if c in df.columns]
    return df.select([df[f"`{c}`"] for c in [*(c for c in df.columns if c not in last), *last]])


def normalize(df: DataFrame) -> DataFrame:
    """Drop the unused columns, then rename to the analysis names."""
    return rename_columns(drop_columns(df))


def municipal_rows(df: DataFrame, key: str = "municipio") -> DataFrame:
    """Keep rows that name a municipality (state and country rows have NULL there)."""
    return df.where(F.col(key).isNotNull())


def most_reported(df: DataFrame, key: str = "municipio") -> Column:
    """The non-NULL value of ``key`` on the most rows, ties to the least by code point.

    Returned as a scalar-subquery Column, so the choice stays inside the plan
    instead of going through the driver.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    top = counts.orderBy(F.desc("count"), F.asc(key)).limit(1).select(key)
    return top.scalar()


def series_slice(
    df: DataFrame,
    name: str | Column,
    before: str | _dt.date | Column,
    key: str = "municipio",
    date: str = presets.DATE_COLUMN,
) -> DataFrame:
    """Rows of one place, matched by exact name in any state, strictly before a date.

    The name is compared as exact text: case, spaces and Unicode form matter.
    Rows with a NULL date are out.
    """
    name_col = name if isinstance(name, Column) else F.lit(name)
    if isinstance(before, Column):
        cutoff = before
    else:
        cutoff = F.lit(before).cast("date") if isinstance(before, str) else F.lit(before)
    return df.where((F.col(key) == name_col) & (F.col(date) < cutoff))


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(f"`{c}`").asc_nulls_first() for c in cols]


def sorted_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort on the keys, NULLs first.

    Rows tied on the keys may come in any order, so a row id is added as
    tie-breaker: the range partitioner can then split a hot key, even a group of
    identical rows, over many tasks instead of sending all its rows to one.
    """
    with_id = df.withColumn("__rid", F.monotonically_increasing_id())
    return with_id.orderBy(*_asc(keys), F.col("__rid")).drop("__rid")


def preview_rows(df: DataFrame, n: int = 20, first: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in a fixed order: ``first`` columns, then all others.

    ``orderBy`` + ``limit`` plans as a top-k: each task keeps its best ``n`` rows
    and only those are merged, so no full sort or shuffle of the table happens.
    """
    order = list(first) + [c for c in df.columns if c not in first]
    return df.orderBy(*_asc(order)).limit(n)
