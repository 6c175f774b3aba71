"""Estimates over made-up case counts, against plain recomputations."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from panelkit.operators import level_shifts, outbreaks
from panelkit.operators.name_codes import candidates, code_by_name, folded
from panelkit.operators.nowcast import nowcast
from panelkit.operators.reproduction import reproduction_number

START = dt.date(2020, 3, 1)  # a Sunday


def day(n):
    return START + dt.timedelta(days=n)


def test_reproduction_number_counts_calendar_days(spark):
    rows = [("S", "a", day(0), 8), ("S", "a", day(0), 8), ("S", "b", day(2), 4), (None, "c", day(1), -2), ("S", None, day(3), 99)]
    df = spark.createDataFrame(rows, "estado string, municipio string, data date, casos_novos int")
    got = {(r.estado, r.data): (r.casos, r.reproducao) for r in reproduction_number(df, [0.5, 0.25]).collect()}
    assert got == {
        ("S", day(0)): (8.0, None),
        ("S", day(1)): (0.0, 8 / 4),
        ("S", day(2)): (4.0, 12 / 6),
        (None, day(1)): (-2.0, None),
    }


def _cheapest_cut(y, penalty):
    def cost(part):
        return sum((v - sum(part) / len(part)) ** 2 for v in part) + penalty

    cuts = (c for k in range(len(y)) for c in itertools.combinations(range(1, len(y)), k))
    return min(sum(cost(y[a:b]) for a, b in itertools.pairwise((0, *c, len(y)))) for c in cuts)


def test_periods_have_the_least_cost_of_all_cuts():
    rng = random.Random(3)
    for penalty in (0.05, 0.5, 3):
        for n in (1, 2, 5, 11):
            y = [rng.choice([0, 1, 4]) + rng.random() for _ in range(n)]
            starts = level_shifts.period_starts(np.array(y), penalty)
            parts = [np.array(y[a:b]) for a, b in itertools.pairwise([*starts, n])]
            assert sum(((p - p.mean()) ** 2).sum() + penalty for p in parts) == pytest.approx(_cheapest_cut(y, penalty))


def _cheapest_by_day(y, penalty):
    best = [0.0]
    for end in range(1, len(y) + 1):
        best.append(penalty + min(best[a] + ((y[a:end] - y[a:end].mean()) ** 2).sum() for a in range(end)))
    return best[-1]


@pytest.mark.parametrize("penalty", [0, 0.3, 20])
def test_long_histories_have_the_least_cost_whether_levels_last_or_not(penalty):
    rng = np.random.default_rng(6)
    steady = np.repeat(rng.normal(0, 3, 6), 40) + rng.normal(0, 0.4, 240)
    for y in (steady, np.tile([0.0, 0, 6, 6, 5, 6, 5], 25), rng.normal(0, 2, 150), np.zeros(100)):
        starts = level_shifts.period_starts(y, penalty)
        parts = [y[a:b] for a, b in itertools.pairwise([*starts, len(y)])]
        assert sum(((p - p.mean()) ** 2).sum() + penalty for p in parts) == pytest.approx(_cheapest_by_day(y, penalty), abs=1e-6)


def test_level_shift_is_found_between_days_with_values(spark):
    rows = [("S", "a", day(2 * i), 1 if i < 30 else 500) for i in range(60)]
    rows += [("S", "a", day(0), 3), (None, "b", day(1), -4), ("S", "a", day(1), None), ("S", None, day(1), 7)]
    df = spark.createDataFrame(rows, "estado string, municipio string, data date, casos_novos int")
    got = sorted(map(tuple, level_shifts.level_shifts(df).collect()), key=repr)
    assert got == sorted(
        [("S", "a", day(0), day(58), 30, pytest.approx(31 / 30)), ("S", "a", day(60), day(118), 30, 500.0), (None, "b", day(1), day(1), 1, -4.0)],
        key=repr,
    )


def test_best_window_of_every_region_matches_a_plain_search(spark):
    rng = random.Random(5)
    counts = {(r, w): rng.randint(0, 9) + (60 if r == 2 and w in (5, 6) else 0) for r in (1, 2, 3) for w in range(14)}
    rows = [("S", f"t{r}", r, day(7 * w + 3), n) for (r, w), n in counts.items() if n]
    df = spark.createDataFrame(rows, "estado string, municipio string, cod_regiao_saude int, data date, casos_novos int")
    total, weeks = sum(counts.values()), {w for (_, w), n in counts.items() if n}
    found = {r.cod_regiao_saude: r for r in outbreaks.outbreak_scan(df, spreads=200).collect()}
    for region in (1, 2, 3):
        own, best = sum(n for (r, _), n in counts.items() if r == region), (0, 0, 0)
        for length, first in itertools.product(range(1, 9), range(min(weeks), max(weeks) + 1)):
            span = range(first, first + length)
            if span[-1] <= max(weeks):
                c = sum(counts[region, w] for w in span)
                e = own * sum(counts[r, w] for r in (1, 2, 3) for w in span) / total
                if c > e:
                    best = max(best, (c * math.log(c / e) + (total - c) * math.log((total - c) / (total - e)), -length, -first))
        row = found[region]
        assert (row.pontuacao, row.semanas, row.inicio) == (pytest.approx(best[0]), -best[1], day(-7 * best[2]))
    assert found[2].p_valor == 0 and found[2].inicio == day(35) and found[2].semanas == 2


def test_chance_of_a_score_agrees_with_shuffled_cases(spark):
    rng = np.random.default_rng(4)
    table = rng.integers(0, 12, size=(5, 12))
    regions, weeks = (np.repeat(np.arange(n), table.sum(axis=1 - axis)) for axis, n in enumerate(table.shape))
    shuffled = []
    for _ in range(1000):
        spread = np.zeros(table.shape, dtype=int)
        np.add.at(spread, (regions, rng.permutation(weeks)), 1)
        shuffled.append(outbreaks.best_score(spread))
    drawn = [r.melhor for r in outbreaks.chance_scores(spark, table.sum(axis=1), table.sum(axis=0)).collect()]
    for share in (0.1, 0.5, 0.9):
        assert np.mean(np.array(drawn) >= np.quantile(shuffled, share)) == pytest.approx(1 - share, abs=0.08)


def test_chance_among_many_regions_agrees_with_spreading_all_cases(spark):
    rng = np.random.default_rng(5)
    regions = np.repeat([3, 40, 500, 900], [150, 150, 100, 100])
    weeks = rng.multinomial(regions.sum(), rng.dirichlet(np.full(30, 5.0)))
    spread = [r.melhor for r in outbreaks.chance_scores(spark, regions, weeks).collect()]
    sizes, count = np.unique(regions, return_counts=True)
    scores = outbreaks.chance_scores_of_many(spark, sizes, count, weeks)
    assert len(scores) == 1000
    for share in (0.05, 0.3, 0.5, 0.7, 0.95):
        assert np.mean(np.array(scores) >= np.quantile(spread, share)) == pytest.approx(1 - share, abs=0.05)


def test_spreads_keep_all_totals(monkeypatch):
    regions, weeks = np.array([5, 0, 70, 25]), np.array([10, 0, 60, 30])
    for limit in (10**9, 0):  # exact draws, then the approximation for very large numbers
        monkeypatch.setattr(outbreaks, "EXACT_BELOW", limit)
        table = outbreaks.spread(np.random.default_rng(1), regions, weeks)
        assert (table >= 0).all() and table.sum(axis=1).tolist() == regions.tolist() and table.sum(axis=0).tolist() == weeks.tolist()


def test_nowcast_follows_how_earlier_days_grew(spark):
    today, rows = day(100), []
    for code, n in ((11, 40), (12, 400)):
        for d in range(101):
            final = n + d % 7  # a quarter of a day's cases arrive each day, in two states of different size
            parts = [final * (k + 1) // 4 - final * k // 4 for k in range(4)]
            rows += [(code, day(d), day(d + k), part) for k, part in enumerate(parts)]
    rows.append((13, day(100), day(100), 0))  # nothing known yet
    deliveries = spark.createDataFrame(rows, "coduf int, data date, entrega date, casos long")
    got = {(r.coduf, r.data): r for r in nowcast(deliveries, today).collect()}
    assert len(got) == 3 * 14
    for code, n in ((11, 40), (12, 400)):
        for d in range(87, 101):
            row, final = got[code, day(d)], n + d % 7
            assert row.casos_conhecidos == final * min(101 - d, 4) // 4
            assert row.casos_estimados == pytest.approx(final, rel=0.1)
    assert got[13, day(100)].casos_estimados == 0
    later = deliveries.where(deliveries.entrega <= today)
    assert {(r.coduf, r.data): r for r in nowcast(later, today).collect()} == got


def _errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_names_find_their_code_despite_errors(spark):
    rng = random.Random(11)
    names = ["".join(rng.choice("aab ") for _ in range(rng.randint(1, 9))).strip() or "a" for _ in range(60)]
    known = [("S" if i % 3 else "T", name, i) for i, name in enumerate(names)] + [("S", "Águas  Lindas", 900), (None, "x", 901)]
    asked = [("S", "".join(rng.choice("ab ") for _ in range(rng.randint(0, 8)))) for _ in range(50)]
    asked += [("S", "AGUAS LINDA"), ("S", "águas lindas "), ("S", "far from all names"), ("U", "a"), (None, "x"), ("S", "")]
    listed = spark.createDataFrame(asked + asked[:3], "estado string, municipio string")
    got = {(r.estado, r.municipio): (r.codmun, r.distancia) for r in code_by_name(listed, spark.createDataFrame(known, "estado string, municipio string, codmun int")).collect()}
    assert got["S", "AGUAS LINDA"] == (900, 1) and got["S", "águas lindas "] == (900, 0) and got[None, "x"] == (None, None)
    fold = folded.func
    import pandas as pd

    simple = dict(zip([*names, "Águas  Lindas", "x"], fold(pd.Series([*names, "Águas  Lindas", "x"])), strict=True))
    for state, name in set(asked):
        errors = {}
        for s, k, code in known:
            if s == state and s is not None:
                errors.setdefault(_errors(fold(pd.Series([name]))[0], simple[k]), set()).add(code)
        least = min(errors, default=9)
        codes = errors.get(least, set())
        assert got[state, name] == ((min(codes) if len(codes) == 1 else None, least) if least <= 2 else (None, None)), (state, name)


def test_common_beginnings_and_endings_do_not_bring_names_together(spark):
    rng = random.Random(2)
    names = ["santa " + "".join(rng.choices("abcdefghij", k=8)) + " do norte" for _ in range(300)]
    long = "vila " + "".join(rng.choices("abcdefghij", k=97))
    known = spark.createDataFrame([("S", n) for n in [*names, long, long[:20]]], "estado string, known string")
    asked = [n[:2] + n[3:] for n in names] + [long[1:60] + long[61:], long + "xy", long[:19]]
    pairs = candidates(spark.createDataFrame([("S", n) for n in asked], "estado string, name string"), known).collect()
    found = {(r.name, r.known) for r in pairs}
    assert found >= set(zip(asked, [*names, long, long, long[:20]], strict=False)) and len(pairs) < 2 * len(names)
