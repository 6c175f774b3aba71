"""Forecasts for municipalities, states and the country that add up.

Single municipalities are noisy and their medians miss what only shows in sums,
while a state's own forecast says nothing about its parts. Each state's total is
therefore set halfway between both views, and its municipalities are scaled to
it. The country is the sum of the states.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.keys import join_on_keys
from panelkit.operators.localities import FORECAST_DAYS, daily_values
from panelkit.presets import SERIES_KEYS

#: Latest reported days of a municipality, and latest days of a state, that their level rests on.
TOWN_DAYS = 10
STATE_DAYS = 14
#: Days from which the weekly pattern is taken.
PATTERN_DAYS = 56


def _weekday_pattern(daily: DataFrame) -> DataFrame:
    """How the country's cases of each weekday compare with the usual day: seven rows at most."""
    usual = daily.agg(F.median("casos")).scalar()
    ratio = F.coalesce(F.try_divide(F.median("casos"), usual), F.lit(1.0))
    return daily.groupBy(F.dayofweek("data").alias("weekday")).agg(F.least(F.greatest(ratio, F.lit(0.1)), F.lit(10.0)).alias("factor"))


def coherent_forecast(df: DataFrame, start: _dt.date) -> DataFrame:
    """Expected new cases for each of the two weeks from ``start``, for every ``nivel``.

    ``municipio`` rows have a name, ``estado`` rows only a state (or none, for
    municipalities without one) and the ``pais`` row neither. Rows from
    ``start`` on are never read.
    """
    past = daily_values(df.where((F.col("data") < F.lit(start)) & F.col("municipio").isNotNull())).where("casos IS NOT NULL")
    since = F.lit(start - _dt.timedelta(days=PATTERN_DAYS))
    by_state = past.where(F.col("data") >= since).groupBy("estado", "data").agg(F.sum("casos").alias("casos"))
    pattern = _weekday_pattern(by_state.groupBy("data").agg(F.sum("casos").alias("casos")))

    newest = F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("data")))
    towns = (
        past.withColumn("age", newest)
        .where(F.col("age") <= TOWN_DAYS)
        .groupBy(*SERIES_KEYS)
        .agg(F.greatest(F.median("casos"), F.lit(0.0)).alias("level"))
    )
    # A state's level is free of the weekly pattern, so that any latest days serve.
    states = (
        by_state.where(F.col("data") >= F.lit(start - _dt.timedelta(days=STATE_DAYS)))
        .join(F.broadcast(pattern), F.dayofweek("data") == F.col("weekday"))
        .groupBy("estado")
        .agg(F.greatest(F.median(F.col("casos") / F.col("factor")), F.lit(0.0)).alias("own"))
    )
    sums = towns.groupBy("estado").agg(F.sum("level").alias("parts"), F.count("*").alias("towns"))
    target = join_on_keys(sums, states, ["estado"], "left").select(
        "estado", "parts", "towns", ((F.col("parts") + F.coalesce("own", "parts")) / 2).alias("target")
    )
    # Where all municipalities expect nothing, the state's share is spread evenly.
    scaled = F.when(F.col("parts") > 0, F.col("level") * F.col("target") / F.col("parts")).otherwise(F.col("target") / F.col("towns"))
    days = F.sequence(F.lit(start), F.lit(start + _dt.timedelta(days=FORECAST_DAYS - 1)))
    leaves = (
        join_on_keys(towns, target, ["estado"])
        .select(*SERIES_KEYS, scaled.alias("level"), F.explode(days).alias("data"))
        .join(F.broadcast(pattern), F.dayofweek("data") == F.col("weekday"), "left")
        .select(*SERIES_KEYS, "data", (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("casos_previstos"))
    )
    # Municipal rows have a name, so the levels cannot be mistaken for each other.
    level = F.when(F.grouping("municipio") == 0, "municipio").when(F.grouping("estado") == 0, "estado").otherwise("pais")
    return (
        leaves.groupingSets([["data", "estado", "municipio"], ["data", "estado"], ["data"]], "data", "estado", "municipio")
        .agg(level.alias("nivel"), F.sum("casos_previstos").alias("casos_previstos"))
        .select("nivel", "estado", "municipio", "data", "casos_previstos")
    )
