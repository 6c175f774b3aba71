"""Weeks in which a health region has more cases than chance explains.

Every window of up to eight weeks is scored by how much likelier its cases are
under a rate of its own than under the rate that the region's and the weeks'
totals imply. How often chance alone scores as high is found by spreading the
same cases at random, with the totals of all regions and weeks kept.

With many regions, nearly all such spreads would be spent on regions far from
any high score. A region's cases then hardly depend on those of another, so the
chance of a high score is found for each size of region, from random histories
that are drawn near such a score and weighted by how likely they are
(importance sampling). Its cost depends on the sizes, not on the number of regions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.keys import by_series
from panelkit.operators.localities import week_start
from panelkit.runtime import materialize

LONGEST_WINDOW = 8
#: Random spreads; a probability of one half is then known to about 0.016.
SPREADS = 1000
SPREADS_PER_TASK = 25
#: Up to this number of regions, all cases are spread at random together.
FEW_REGIONS = 2000
#: Regions whose totals differ by less than about 2 % count as one size.
SIZES_PER_E_FOLD = 50
#: Random histories are drawn in batches of this size: one for each size of region, and this number of batches at least.
HISTORIES = 200
BATCHES = 1000
#: numpy draws exactly only from fewer cases than this.
EXACT_BELOW = 10**9


def weekly_counts(df: DataFrame) -> DataFrame:
    """Cases of each health region in each week, Sunday to Saturday, in whole numbers."""
    known = df.where("municipio IS NOT NULL AND data IS NOT NULL AND cod_regiao_saude IS NOT NULL AND casos_novos IS NOT NULL")
    town = ["cod_regiao_saude", "estado", "municipio"]
    days = known.select(*town, "data", "casos_novos")
    towns = by_series(days, town, days.count()).groupBy(*town, "data").agg(F.avg("casos_novos").alias("casos"))
    # Sums of means are off by tiny amounts, which must not decide how a half is rounded.
    rounded = F.floor(F.round(F.sum("casos"), 6) + 0.5)
    return towns.groupBy("cod_regiao_saude", week_start(F.col("data")).alias("semana")).agg(
        F.greatest(rounded, F.lit(0)).cast("long").alias("casos")
    )


def _score(c: Column, e: Column, total: Column) -> Column:
    rest = F.when(c < total, (total - c) * F.ln((total - c) / (total - e))).otherwise(0.0)
    return F.when(c > e, c * F.ln(c / e) + rest).otherwise(0.0)


def _window_sums(table: np.ndarray, length: int) -> np.ndarray:
    sums = np.concatenate([np.zeros((table.shape[0], 1)), table.cumsum(axis=1)], axis=1)
    return sums[:, length:] - sums[:, :-length]


def _scores(c: np.ndarray, e: np.ndarray, total: float) -> np.ndarray:
    """The score of ``c`` cases instead of ``e``; 0 if there are no more than expected."""
    rest = total - c
    with np.errstate(divide="ignore", invalid="ignore"):
        score = c * np.log(c / e) + np.where(rest > 0, rest * np.log(rest / (total - e)), 0.0)
    return np.where(c > e, score, 0.0)


def best_score(table: np.ndarray) -> float:
    """The highest score of any region (row) and window of weeks (columns)."""
    total, by_region, by_week = table.sum(), table.sum(axis=1, keepdims=True), table.sum(axis=0, keepdims=True)
    best = 0.0
    for length in range(1, min(LONGEST_WINDOW, table.shape[1]) + 1):
        c, e = _window_sums(table, length), by_region * _window_sums(by_week, length) / total
        more = c > e
        best = max(best, _scores(c[more], e[more], total).max(initial=0.0))
    return best


def spread(rng: np.random.Generator, regions: np.ndarray, weeks: np.ndarray) -> np.ndarray:
    """The cases dealt out at random so that every region and week keeps its total."""
    left, table = weeks.copy(), np.zeros((len(regions), len(weeks)), dtype=np.int64)
    for row, cases in enumerate(regions):
        pool = int(left.sum())
        if pool < EXACT_BELOW:
            drawn = rng.multivariate_hypergeometric(left, cases, method="marginals")
        else:
            # So many cases are as good as normally distributed; the remainder goes where there is room.
            share = cases / pool
            noise = rng.normal(size=len(left)) * np.sqrt(left * share * (1 - share))
            drawn = np.clip(np.rint(left * share + noise - noise.sum() * left / pool), 0, left).astype(np.int64)
            missing = int(cases - drawn.sum())
            room = np.cumsum(left - drawn if missing > 0 else drawn)
            step = np.diff(np.minimum(room, abs(missing)), prepend=0)
            drawn += step if missing > 0 else -step
        table[row], left = drawn, left - drawn
    return table


def chance_scores(spark, regions: np.ndarray, weeks: np.ndarray, spreads: int = SPREADS, seed: int = 1) -> DataFrame:
    """``melhor``: the highest score in each of ``spreads`` random spreads, the same in every run."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [best_score(spread(np.random.default_rng([seed, i]), regions, weeks)) for i in batch["id"]]
            yield pd.DataFrame({"melhor": scores})

    return spark.range(0, spreads, 1, max(1, spreads // SPREADS_PER_TASK)).mapInPandas(run, "melhor double")


def _all_windows(table: np.ndarray) -> np.ndarray:
    return np.concatenate([_window_sums(table, length) for length in range(1, min(LONGEST_WINDOW, table.shape[1]) + 1)], axis=1)


def random_histories(rng: np.random.Generator, cases: int, weeks: np.ndarray, levels: np.ndarray, draws: int = HISTORIES) -> tuple[np.ndarray, np.ndarray]:
    """Best scores of random histories of a region, drawn near the score ``levels``, and the probability each stands for.

    The summed probabilities of the histories that reach a score estimate how
    likely a region with so many cases reaches it by chance.
    """
    total, share = float(weeks.sum()), weeks / weeks.sum()
    spans = _all_windows(np.eye(len(weeks))).T  # one row a window: the weeks in it
    within = spans @ share
    usable = (within > 0) & (within < 1 - 1e-12)
    spans, within = spans[usable], within[usable]
    if not len(within):
        return np.zeros(0), np.zeros(0)
    # The number of cases with which each window just reaches each level, between the expected and all.
    low = np.repeat(cases * within[None], len(levels), axis=0)
    high = np.full_like(low, cases)
    for _ in range(40):
        middle = (low + high) / 2
        below = _scores(middle, cases * within, total) < levels[:, None]
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    raised = np.minimum(high / cases, 1 - (1 - within) / (cases + 1))
    inside, outside = np.log(raised / within), np.log((1 - raised) / (1 - within))

    level, window = rng.integers(len(levels), size=draws), rng.integers(len(within), size=draws)
    chances = share * np.exp(np.where(spans[window] > 0, inside[level, window][:, None], outside[level, window][:, None]))
    history = rng.multinomial(cases, chances / chances.sum(axis=1, keepdims=True))
    held = history @ spans.T
    likelier = np.mean([np.exp(held * i + (cases - held) * o).mean(axis=1) for i, o in zip(inside, outside, strict=True)], axis=0)
    return _scores(held, cases * within, total).max(axis=1), 1 / likelier / draws


def chance_scores_of_many(spark, sizes: np.ndarray, regions: np.ndarray, weeks: np.ndarray, spreads: int = SPREADS, seed: int = 1) -> list[float]:
    """The highest scores that ``spreads`` random spreads would have, evenly spaced in probability.

    ``regions`` regions have about ``sizes`` cases each.
    """
    levels = np.log(regions.sum()) + np.arange(1, 11, 2)
    repeats = -(-BATCHES // len(sizes))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in batch["id"]:
                size = i % len(sizes)
                best, chance = random_histories(np.random.default_rng([seed, i]), int(sizes[size]), weeks, levels)
                yield pd.DataFrame({"melhor": best, "regioes": chance * regions[size] / repeats})

    drawn = spark.range(0, len(sizes) * repeats, 1, len(sizes) * repeats // SPREADS_PER_TASK).mapInPandas(run, "melhor double, regioes double")
    reached = drawn.groupBy(F.round("melhor", 2).alias("melhor")).agg(F.sum("regioes").alias("regioes")).orderBy(F.desc("melhor")).toPandas()
    # So many regions are expected to reach a score; that any does follows from their independence.
    any_region = 1 - np.exp(-reached["regioes"].cumsum().to_numpy())
    place = np.searchsorted(any_region, (np.arange(spreads) + 0.5) / spreads)
    return np.append(reached["melhor"].to_numpy(), 0.0)[place].tolist()


def outbreak_scan(df: DataFrame, spreads: int = SPREADS) -> DataFrame:
    """Each health region's most unlikely excess: when, how many cases instead of how many, and its probability.

    Ties go to the shortest, then the earliest window. Only the totals of the
    weeks and of a few regions, or else the sizes of many, reach the driver, and
    the best scores by chance.
    """
    spark = df.sparkSession
    counts = materialize(weekly_counts(df), "weekly-counts")
    ends = counts.agg(F.struct(F.min("semana").alias("first"), F.max("semana").alias("last"))).scalar()
    every_week = F.sequence(ends.getField("first"), ends.getField("last"), F.expr("INTERVAL 7 DAYS"))
    empty = counts.select("cod_regiao_saude").distinct().select("cod_regiao_saude", F.explode(every_week).alias("semana"), F.lit(0).alias("casos"))
    table = materialize(counts.union(empty).groupBy("cod_regiao_saude", "semana").agg(F.sum("casos").alias("casos")), "region-weeks")
    by_week = table.groupBy("semana").agg(F.sum("casos").alias("todos")).withColumn("total", F.sum("todos").over(Window.partitionBy()))

    region = Window.partitionBy("cod_regiao_saude")
    ahead = [region.orderBy("semana").rowsBetween(0, length - 1) for length in range(1, LONGEST_WINDOW + 1)]
    windows = F.array(
        *[
            F.when(F.count("semana").over(w) == i, F.struct(F.lit(i).alias("semanas"), F.sum("casos").over(w).alias("c"), F.sum("todos").over(w).alias("t")))
            for i, w in enumerate(ahead, start=1)
        ]
    )
    scored = (
        table.join(F.broadcast(by_week), "semana")  # one row a week
        .select("cod_regiao_saude", "semana", "total", F.sum("casos").over(region).alias("own"), windows.alias("windows"))
        .select("cod_regiao_saude", "semana", "total", "own", F.explode("windows").alias("w"))
        .where("w IS NOT NULL")
        .withColumn("esperados", F.col("own") * F.col("w.t") / F.col("total"))
        .withColumn("pontuacao", _score(F.col("w.c"), F.col("esperados"), F.col("total")))
        .where("pontuacao > 0")
    )
    order = F.struct(-F.col("pontuacao"), "w.semanas", "semana")
    columns = F.struct(F.col("semana").alias("inicio"), "w.semanas", F.col("w.c").alias("casos"), "esperados", "pontuacao")
    best = scored.groupBy("cod_regiao_saude").agg(F.min(F.struct(order.alias("o"), columns.alias("v")))["v"].alias("v")).select("cod_regiao_saude", "v.*")

    weeks = np.array([r[0] for r in by_week.orderBy("semana").select("todos").collect()], dtype=np.int64)
    if not weeks.sum():
        return best.withColumn("p_valor", F.lit(1.0))
    totals = table.groupBy("cod_regiao_saude").agg(F.sum("casos").alias("n"))
    if totals.count() <= FEW_REGIONS:
        regions = np.array([r["n"] for r in totals.orderBy("cod_regiao_saude").collect()], dtype=np.int64)
        scores = [r["melhor"] for r in chance_scores(spark, regions, weeks, spreads).collect()]
    else:
        size = F.round(F.ln("n") * SIZES_PER_E_FOLD)
        sizes = totals.where("n > 0").groupBy(size.alias("size")).agg(F.avg("n").alias("n"), F.count("*").alias("regions")).orderBy("size").toPandas()
        scores = chance_scores_of_many(spark, sizes["n"].round().to_numpy(), sizes["regions"].to_numpy(), weeks, spreads)
    reached = F.size(F.filter(F.lit(scores), lambda s: s >= F.col("pontuacao") - 1e-9))
    return best.withColumn("p_valor", reached / F.lit(float(spreads)))
