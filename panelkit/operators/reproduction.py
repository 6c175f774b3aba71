"""The reproduction number of each state: how many new cases one case leads to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.localities import daily_values

#: Share of a case's followers that are reported 1, 2, … days after it.
GENERATION_WEIGHTS = (1 / 16, 2 / 16, 3 / 16, 4 / 16, 3 / 16, 2 / 16, 1 / 16)
#: Days that each estimate sums over, so that weekdays without reports do not show.
SPAN = 7


def reproduction_number(df: DataFrame, weights: Sequence[float] = GENERATION_WEIGHTS) -> DataFrame:
    """Each state's new cases of every calendar day beside those that earlier days led to expect.

    ``reproducao`` is the ratio of both over a week; it is NULL where nothing
    was expected. Weights go by calendar distance, so every day between a
    state's first and last report has a row, with 0 cases if none was reported.
    """
    towns = daily_values(df.where("municipio IS NOT NULL AND casos_novos IS NOT NULL"))
    reported = towns.groupBy("estado", "data").agg(F.sum("casos").alias("casos"))
    calendar = reported.groupBy("estado").agg(F.explode(F.sequence(F.min("data"), F.max("data"))).alias("data"))
    days = reported.union(calendar.withColumn("casos", F.lit(0.0))).groupBy("estado", "data").agg(F.sum("casos").alias("casos"))
    by_day = Window.partitionBy("estado").orderBy("data")
    expected = sum(w * F.lag("casos", k, 0.0).over(by_day) for k, w in enumerate(weights, start=1))
    week = by_day.rowsBetween(1 - SPAN, 0)
    summed = F.sum("expected").over(week)
    return days.withColumn("expected", expected).select(
        "estado", "data", "casos", F.when(summed >= 1e-9, F.sum("casos").over(week) / summed).alias("reproducao")
    )
