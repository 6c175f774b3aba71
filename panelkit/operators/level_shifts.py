"""Days on which a municipality's level of new cases shifts.

Each history is cut into periods at the least total cost of all possible cuts:
squared differences from the period's mean on a log scale, plus a fixed penalty
for each period. The search adds several days at a time, as long as no period
can pay that starts among them, and drops starting points that can no longer
win. Both keep it exact, and the second nearly linear.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelkit.operators.localities import daily_values
from panelkit.presets import SERIES_KEYS

PENALTY = 20.0
#: Most days that the search adds in one step.
DAYS_AT_ONCE = 32


def period_starts(y: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of the cheapest cut begin."""
    y = y - y.mean()
    sums, squares = np.concatenate([[0.0], y.cumsum()]), np.concatenate([[0.0], (y * y).cumsum()])
    best, start = np.zeros(len(y) + 1), np.zeros(len(y) + 1, dtype=int)
    open_starts, done, ahead = np.array([0]), 0, 1
    while done < len(y):
        ends = np.arange(done + 1, min(done + ahead, len(y)) + 1)[:, None]
        total = sums[ends] - sums[open_starts]
        cost = best[open_starts] + squares[ends] - squares[open_starts] - total * total / (ends - open_starts)
        least = cost.min(axis=1)
        # A period that starts among these days costs a penalty more, so it can't win until costs have risen by that.
        settled = max(1, int(np.searchsorted(least, least[0] + penalty, side="right")))
        days = np.arange(done + 1, done + settled + 1)
        best[days], start[days] = least[:settled] + penalty, open_starts[cost[:settled].argmin(axis=1)]
        done += settled
        # A start that is dearer than the best cut even without a penalty stays so: a later cut here is cheaper.
        open_starts = np.append(open_starts[cost[settled - 1] <= best[done]], days)
        ahead = min(2 * settled, DAYS_AT_ONCE)
    starts, end = [], len(y)
    while end > 0:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def level_shifts(df: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row for each period of steady level of every municipality, in days with a value.

    Values are means of a day's reports. A group is one municipality's days, so
    its size is bounded by the calendar.
    """

    def cut(days: pa.Table) -> pa.Table:
        days = days.sort_by("data")
        values = days["casos"].to_numpy()
        starts = np.array(period_starts(np.log1p(np.maximum(values, 0.0)), penalty))
        ends = np.append(starts[1:], len(values))
        first, last = days.take(starts), days.take(ends - 1)
        return pa.table(
            {
                "estado": first["estado"],
                "municipio": first["municipio"],
                "inicio": first["data"],
                "fim": last["data"],
                "dias": pa.array(ends - starts, pa.int32()),
                "media": pa.array([values[a:b].mean() for a, b in zip(starts, ends, strict=True)]),
            }
        )

    values = daily_values(df.where("municipio IS NOT NULL AND casos_novos IS NOT NULL"))
    return values.groupBy(*SERIES_KEYS).applyInArrow(
        cut, "estado string, municipio string, inicio date, fim date, dias int, media double"
    )
