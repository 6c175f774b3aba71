"""Calendar and season features of a date column, as built-in Spark expressions.

Every function returns a Column, so the features stay inside whole-stage
codegen and can be combined in a single projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import presets


def _col(date: str | Column) -> Column:
    return F.col(date) if isinstance(date, str) else date


def _label(labels: Sequence[str], number: Column) -> Column:
    """The label of that number, counted from 1; much faster than formatting the date of every row."""
    # element_at does not give NULL for a NULL index, so guard it.
    return F.when(number.isNotNull(), F.element_at(F.array(*[F.lit(label) for label in labels]), number))


def calendar_year(date: str | Column) -> Column:
    """Calendar year as int; NULL for a NULL date."""
    return F.year(_col(date))


def month_name(date: str | Column) -> Column:
    """Full English month name (January ... December)."""
    return _label(presets.MONTHS, F.month(_col(date)))


def month_number(date: str | Column) -> Column:
    """Month, 1 for January to 12 for December."""
    return F.month(_col(date))


def month_name_pt(date: str | Column) -> Column:
    """Portuguese month name, looked up by month number."""
    return _label(presets.MONTHS_PT, F.month(_col(date)))


def weekday_name(date: str | Column) -> Column:
    """Full English weekday name (Sunday ... Saturday)."""
    return _label(presets.WEEKDAYS, F.dayofweek(_col(date)))


def weekday_name_pt(date: str | Column) -> Column:
    """Portuguese weekday name; dayofweek gives 1 for Sunday."""
    return _label(presets.WEEKDAYS_PT, F.dayofweek(_col(date)))


def weekday_number(date: str | Column) -> Column:
    """Weekday number with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(_col(date)) - 1


def season(date: str | Column) -> Column:
    """Southern-hemisphere season, both ends of each range inclusive.

    A NULL date matches no range and falls through to the last season,
    Primavera, so silver rows without a date still carry a season label.
    """
    d = _col(date)
    month_day = F.month(d) * 100 + F.dayofmonth(d)
    starts = [(name, month * 100 + day) for name, month, day in presets.SEASON_STARTS]
    (summer, summer_from), (autumn, autumn_from), (winter, winter_from), (spring, spring_from) = starts
    return (
        F.when((month_day >= summer_from) | (month_day < autumn_from), F.lit(summer))
        .when(month_day < winter_from, F.lit(autumn))
        .when(month_day < spring_from, F.lit(winter))
        .otherwise(F.lit(spring))
    )


FEATURES = {
    "ano": calendar_year,
    "mes": month_name,
    "mes_numerico": month_number,
    "mes_traduzido": month_name_pt,
    "dia_semana": weekday_name,
    "dia_semana_traduzido": weekday_name_pt,
    "dia_semana_numerico": weekday_number,
    "estacao": season,
}


def add_calendar_features(df: DataFrame, date: str = presets.DATE_COLUMN) -> DataFrame:
    """Append the eight calendar columns after all existing columns, in fixed order.

    A string date (ISO text) is read as a date first.
    """
    d = F.col(date)
    if dict(df.dtypes).get(date) == "string":
        d = F.to_date(d)
    return df.withColumns({name: FEATURES[name](d) for name in presets.CALENDAR_COLUMNS})


def add_feature(df: DataFrame, name: str, date: str = presets.DATE_COLUMN) -> DataFrame:
    """Append one calendar column by its output name (e.g. ``estacao``)."""
    return df.withColumn(name, FEATURES[name](F.col(date)))
