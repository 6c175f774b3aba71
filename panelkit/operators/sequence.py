"""Trailing means and running totals over ordered series.

The trailing mean of a row is the mean of the non-NULL values among the ``n``
rows immediately before it in its series (rows, not days: gaps are spanned, the
row itself is excluded); when there is no such value it is the row's own value.
The running total is the sum of the smoothed values from the series' first row
up to and including the row.

Two physical strategies compute the same result:

* **Windowed** (the normal case): one hash shuffle on the series keys, then
  both frames are evaluated by window operators sharing one sort. Each series
  is handled by one task, which is right for series of bounded length.

* **Blocked** (hot series and the keyless whole-input series): a global range
  sort cuts the ordered rows into balanced blocks, positions are frozen with a
  checkpoint, and each block is computed independently. The only cross-block
  data are the last ``n`` values before each block (its carry-in) and the sum
  of each earlier block (its offset); both tables hold at most ``n`` rows per
  (series, block) pair, so no task ever holds more than one block, however
  large a series grows. With keys, a window brings each block's series together
  once more. Without keys the sums are taken while the sorted rows pass by, so
  the rows are exchanged only once.

``smooth`` picks the strategy per series: series above a row threshold take
the blocked path, the rest the windowed one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.keys import broadcast_row_limit, by_series, conf_int, join_on_keys, task_count
from panelkit.operators.shaping import daily_last
from panelkit.runtime import checkpoint_root, materialize

_POS = "__pos"
_BLK = "__blk"
_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def hot_series_rows(df: DataFrame) -> int:
    """Series longer than this many rows are split over tasks (``spark.panelkit.hotSeriesRows``)."""
    return conf_int(df.sparkSession, "hotSeriesRows", 1_000_000)


def tie_break_order(df: DataFrame, first: Sequence[str], skip: Sequence[str] = ()) -> list[Column]:
    """Ascending, NULLs-first sort on ``first`` then on every other column.

    Rows tied on ``first`` may be taken in any order; breaking the tie on the
    remaining columns makes reruns give the same rows (only exact copies stay
    interchangeable, and swapping them changes nothing).
    """
    rest = [c for c in df.columns if c not in first and c not in skip]
    return [F.col(f"`{c}`").asc_nulls_first() for c in list(first) + rest]


# --- windowed strategy -------------------------------------------------------


def windowed_smooth(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    n: int,
    smoothed: str,
    total: str | None,
    columns: Sequence[str] = (),
) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.avg(value).over(w.rowsBetween(-n, -1))
    out = df.withColumn(smoothed, F.coalesce(prev, F.col(value).cast("double")))
    if columns:
        # Putting them in order here takes no step of its own, as it would after the running total.
        out = out.select([f"`{c}`" for c in dict.fromkeys([*columns, smoothed])])
    if total:
        out = out.withColumn(
            total, F.sum(smoothed).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
    return out


# --- blocked strategy --------------------------------------------------------


def _sums_while_passing(df: DataFrame, value: str, n: int) -> DataFrame:
    """Add to ordered rows their block, position and place in it, and sum and count of the ``n`` values before them there.

    A block is one partition. Only the last ``n`` values of a batch are carried to the next.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), 0
        values, known = np.zeros(n), np.zeros(n, dtype=np.int64)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(value))
            values = np.concatenate([values[-n:], column.cast(pa.float64()).fill_null(0.0).to_numpy(zero_copy_only=False)])
            known = np.concatenate([known[-n:], column.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)])
            before = np.lib.stride_tricks.sliding_window_view
            index = np.arange(seen, seen + len(column), dtype=np.int64)
            seen += len(column)
            added = {
                _BLK: np.full(len(column), block, dtype=np.int64),
                _POS: (block << _PARTITION_BITS) + index,
                "__idx": index + 1,
                "__bsum": before(values, n)[:-1].sum(axis=1),
                "__bcnt": before(known, n)[:-1].sum(axis=1),
            }
            names = batch.schema.names + list(added)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added.values())], names=names)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    return df.mapInArrow(add, ", ".join([*fields, f"{_BLK} long, {_POS} long, __idx long, __bsum double, __bcnt long"]))


def _sorted(df: DataFrame, order: Sequence[Column], count: int) -> DataFrame:
    """``df`` sorted as a whole. If ``count`` rows are known to be many, no task sorts more of them on larger inputs.

    Spark would cut the sorted rows by their size in bytes or into a fixed number
    of tasks, which then have to sort ever more rows, in part on disk.
    """
    tasks = task_count(df, count)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.orderBy(*order)
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def blocked_smooth(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    n: int,
    smoothed: str,
    total: str | None,
    broadcast_pairs: bool,
    count: int = 0,
) -> DataFrame:
    columns = df.columns
    keys = list(keys)

    # 1. Global sort; positions follow the sorted order inside each range
    #    partition, and the partition index (upper bits) names the block.
    #    Writing the positioned rows to the shared checkpoint folder freezes
    #    positions, so every later pass (and any recomputed task) sees the same.
    #    The last sort key is a row id, so that even a group of identical rows
    #    (which may be interchanged freely) is spread over several blocks.
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    with_id = df.withColumn("__rid", F.monotonically_increasing_id())
    ordered = _sorted(with_id, [*key_order, *order, F.col("__rid")], count).drop("__rid")
    part = keys + [_BLK]
    w = Window.partitionBy(*part).orderBy(_POS)
    if keys:
        ranked = materialize(ordered.withColumn(_POS, F.monotonically_increasing_id()), "positions")
        ranked = ranked.withColumn(_BLK, F.shiftright(F.col(_POS), _PARTITION_BITS))
        frame = w.rowsBetween(-n, -1)
        rows = ranked.withColumns(
            {
                "__idx": F.row_number().over(w),
                "__bsum": F.sum(value).over(frame),
                "__bcnt": F.count(value).over(frame),
            }
        )
    else:
        rows = ranked = materialize(_sums_while_passing(ordered, value, n), "positions")

    # 2. Carry-in: the last n rows before each (series, block), taken from the
    #    tails of earlier blocks (at most n rows per pair). Inside a block a
    #    series holds consecutive positions, so its tail is the positions above
    #    its last one minus n: a map-side aggregate finds them, no row shuffle.
    ends = ranked.groupBy(*part).agg(F.max(_POS).alias("__end"))
    tails = (
        join_on_keys(ranked.select(*keys, _BLK, _POS, value), ends, part, "inner", broadcast_right=broadcast_pairs)
        .where(F.col(_POS) > F.col("__end") - n)
        .select(*keys, _BLK, _POS, value)
    )
    series_w = Window.partitionBy(*keys).orderBy(_POS) if keys else Window.orderBy(_POS)
    first_w = Window.partitionBy(*part).orderBy(_POS)
    carry = (
        tails.withColumn(
            "__carry", F.collect_list(F.struct(F.col(_POS), F.col(value).alias("v"))).over(series_w.rowsBetween(-n, -1))
        )
        .withColumn("__first", F.row_number().over(first_w) == 1)
        .where("__first")
        .select(*part, "__carry")
    )
    # One carry row per (series, block) pair: at most (series + blocks) rows.
    rows = join_on_keys(rows, carry, part, "left", broadcast_right=broadcast_pairs)

    # 3. Smoothed value: in-block frame plus the part of the carry-in that the
    #    frame still reaches (n - (idx - 1) rows for the first n rows of a block).
    need = F.greatest(F.lit(n) - (F.col("__idx") - 1), F.lit(0))
    carry_col = F.when(F.col("__idx") <= n, F.col("__carry"))  # all other rows have their frame inside the block
    reach = F.filter(carry_col, lambda x, j: j >= F.size(carry_col) - need)
    no_carry = carry_col.isNull()
    carry_sum = F.when(no_carry, F.lit(0.0)).otherwise(
        F.aggregate(reach, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["v"].cast("double"), F.lit(0.0)))
    )
    carry_cnt = F.when(no_carry, F.lit(0)).otherwise(F.size(F.filter(reach, lambda x: x["v"].isNotNull())))
    cnt = F.col("__bcnt") + carry_cnt
    mean = (F.coalesce(F.col("__bsum").cast("double"), F.lit(0.0)) + carry_sum) / cnt
    rows = rows.withColumn(smoothed, F.when(cnt > 0, mean).otherwise(F.col(value).cast("double")))

    if total:
        # 4. Running total: block sums, offsets from earlier blocks of the same
        #    series, plus the running sum inside the block.
        sums = rows.groupBy(*part).agg(F.sum(smoothed).alias("__bs"))
        by_series = Window.partitionBy(*keys).orderBy(_BLK) if keys else Window.orderBy(_BLK)
        offsets = sums.withColumn(
            "__off", F.sum("__bs").over(by_series.rowsBetween(Window.unboundedPreceding, -1))
        ).select(*part, "__off")
        rows = join_on_keys(rows, offsets, part, "left", broadcast_right=broadcast_pairs)
        inner = F.sum(smoothed).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        rows = rows.withColumn(
            total,
            F.when(F.col("__off").isNull() & inner.isNull(), F.lit(None).cast("double")).otherwise(
                F.coalesce(F.col("__off"), F.lit(0.0)) + F.coalesce(inner, F.lit(0.0))
            ),
        )
    return rows.select(*columns, smoothed, *([total] if total else []))


# --- public operators --------------------------------------------------------


def smooth(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    n: int = 7,
    smoothed: str = "casos_novos_suavizado",
    total: str | None = None,
    hot_keys: DataFrame | str | None = None,
    strategy: str = "auto",
    count: int = 0,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Trailing mean (and optionally running total) of ``value`` per series.

    ``order`` must order rows inside a series completely enough for the caller
    (see ``tie_break_order``). With no ``keys`` the whole input is one series
    and the blocked strategy is always used. ``hot_keys`` lists series to split
    over tasks (or is ``ALL_HOT``); ``strategy`` forces "windowed" or
    "blocked" for every series. ``count``, the number of rows if it is known,
    lets a long whole-input series be sorted in tasks of a bounded size.
    ``columns`` puts those of ``df`` in another order where no series is split.
    """
    if n < 1:
        raise ValueError("the trailing frame needs at least one preceding row")
    keys = list(keys)
    if not keys:
        # One series: the pair tables hold one row per block.
        return blocked_smooth(df, keys, order, value, n, smoothed, total, broadcast_pairs=True, count=count)
    if strategy == "blocked" or (isinstance(hot_keys, str) and hot_keys == ALL_HOT):
        return blocked_smooth(df, keys, order, value, n, smoothed, total, broadcast_pairs=False)
    if strategy == "windowed" or hot_keys is None:
        return windowed_smooth(df, keys, order, value, n, smoothed, total, columns)
    cold = join_on_keys(df, hot_keys, keys, "left_anti", broadcast_right=True)
    hot = join_on_keys(df, hot_keys, keys, "left_semi", broadcast_right=True)
    return windowed_smooth(cold, keys, order, value, n, smoothed, total).unionByName(
        # Hot keys are few (checked before broadcasting them), so the pair
        # tables hold at most (hot series + blocks) rows.
        blocked_smooth(hot, keys, order, value, n, smoothed, total, broadcast_pairs=True)
    )


def count_series(counts: DataFrame, rows_col: str, threshold: int) -> tuple[int, int, int]:
    """(number of series, number of series above ``threshold`` rows, number of rows), in one small job.

    ``counts`` is a per-series table (one row per series), built by a grouped
    aggregate that Spark combines map-side.
    """
    row = counts.agg(
        F.count(F.lit(1)).alias("series"),
        F.count(F.when(F.col(rows_col) > threshold, 1)).alias("hot"),
        F.coalesce(F.sum(rows_col), F.lit(0)).alias("rows"),
    ).first()
    return int(row["series"]), int(row["hot"]), int(row["rows"])


ALL_HOT = "all"


def hot_series(counts: DataFrame, keys: Sequence[str], rows_col: str, threshold: int, found: int):
    """Keys of series above ``threshold`` rows (``found`` of them), None, or ``ALL_HOT``.

    The hot list has at most total_rows / threshold entries. When it fits the
    broadcast limit it is materialised once (so the plan does not recompute
    it) and broadcast to split rows between the two strategies; when it does
    not, ``ALL_HOT`` tells the caller to take the blocked strategy for every
    series, which handles any number of long series exactly.

    Long series need the shared checkpoint folder. It is asked for at every
    size, so that a job does not begin to fail on the day a series grows long.
    """
    checkpoint_root(counts.sparkSession)
    if found == 0:
        return None
    if found > broadcast_row_limit(counts.sparkSession):
        return ALL_HOT
    return materialize(counts.where(F.col(rows_col) > threshold).select(*keys), "hot-series")


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    n: int = 7,
    smoothed: str = "casos_novos_suavizado",
    total: str | None = None,
) -> DataFrame:
    """Trailing mean per series ordered by ``time`` (NULLs first), hot series split.

    Counts rows per series first (a cheap pass over the key columns) to find
    series that one task should not hold alone.
    """
    order = tie_break_order(df, [time, value], skip=keys)
    columns, hot = df.columns, None
    if keys:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
        threshold = hot_series_rows(df)
        _, found, rows = count_series(counts, "__rows", threshold)
        hot = hot_series(counts, keys, "__rows", threshold, found)
        if hot is None:
            df = by_series(daily_last(df), keys, rows)
    return smooth(df, keys, order, value, n, smoothed, total, hot_keys=hot, columns=columns)
