"""Physical plan shape: one shuffle of the rows for smoothing, pruned scans, no Python rows."""

import datetime as dt
import io
import re
from contextlib import redirect_stdout

import pytest

from panelkit.operators import keys, outliers
from panelkit.plans import queries as q
from panelkit.presets import DAILY_COLUMNS, PANEL_NAMES, PANEL_SCHEMA


def _plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _exchange_inputs(plan):
    """Input column lists of the shuffle exchanges in a formatted plan."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if line.endswith(") Exchange") and i + 1 < len(lines)]


def test_smoothing_shuffles_rows_once(spark, data_dir):
    plan = _plan(q.smooth_series(spark, f"{data_dir}/sf0.001"))
    row_shuffles = [i for i in _exchange_inputs(plan) if "regiao" in i]
    # the rows move once (by series); the only other exchange carries the
    # per-series partial aggregates that are broadcast back
    assert len(row_shuffles) == 1
    assert "hashpartitioning(estado" in plan
    assert "BroadcastHashJoin" in plan
    sorts = [line for line in plan.splitlines() if line.endswith(") Sort")]
    assert len(sorts) == 1


def test_no_python_evaluation_in_series_plans(spark, data_dir):
    for query in (q.smooth_series, q.trailing_mean, q.region_totals, q.calendar_features):
        plan = _plan(query(spark, f"{data_dir}/sf0.001"))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_row_counts_reads_one_column(spark, data_dir):
    plan = _plan(q.row_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<municipio:string>" in plan


def test_slice_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(q.series_slice(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(data), LessThan(data,2021-01-01)" in plan or "LessThan(data" in plan


def test_whole_input_series_moves_its_rows_once_in_even_blocks(spark, data_dir):
    """The rows are exchanged for the written, sorted copy; only block ends move afterwards."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = q.trailing_mean_global(spark, f"{data_dir}/sf0.01")
        assert not [i for i in _exchange_inputs(_plan(df)) if "regiao" in i]
        written = next(name for name in df.inputFiles() if "positions" in name).rpartition("/")[0]
        sizes = [r["count"] for r in spark.read.parquet(written).groupBy("__blk").count().collect()]
    finally:
        for name, value in saved.items():
            spark.conf.set(name, value)
    assert len(sizes) == 12 and max(sizes) < 2 * sum(sizes) / len(sizes)


@pytest.fixture(scope="module")
def small_panel(spark, tmp_path_factory):
    """200 made-up reports of 10 municipalities, once as the panel and once as a delivery."""
    known = {"regiao": "R", "estado": "S", "coduf": 1, "populacao_tcu_2019": 9}
    rows = [
        known | {"municipio": f"m{i % 10}", "codmun": i % 10, "data": dt.date(2020, 3, 1) + dt.timedelta(days=i // 10), "casos_novos": i % 7}
        for i in range(200)
    ]
    folder = str(tmp_path_factory.mktemp("panel"))
    df = spark.createDataFrame([tuple(r.get(c) for c in PANEL_NAMES) for r in rows], PANEL_SCHEMA)
    for name in ("case_reports", "report_revisions"):
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", [
    "region_totals",
    "state_totals",
    "delivery_changes",
])
def test_tasks_take_a_fixed_number_of_rows_however_small_these_are(spark, small_panel, monkeypatch, query):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 10)
    plan = _plan(getattr(q, query)(spark, small_panel))
    assert re.search(r"hashpartitioning\(estado#\d+, municipio#\d+, (21|41)\), REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("query", [ "region_totals", "state_totals"])
def test_no_more_tasks_than_rows_can_go_to_directly(spark, small_panel, monkeypatch, query):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 1)
    assert re.search(r"hashpartitioning\(estado#\d+, municipio#\d+, 200\), REPARTITION_BY_NUM", _plan(getattr(q, query)(spark, small_panel)))


def test_what_changes_daily_is_exchanged_side_by_side(spark, small_panel):
    df = q.running_total(spark, small_panel)
    (moved,) = [i for i in _exchange_inputs(_plan(df)) if "regiao" in i]
    assert re.findall(r"(\w+)#", moved)[-len(DAILY_COLUMNS):] == list(DAILY_COLUMNS)
    assert df.columns == [*q.drop_unused(spark, small_panel).columns, "casos_novos_suavizado", "casos_acumulados_suavizado"]


def test_rows_are_not_sorted_to_look_up_statistics(spark, small_panel):
    spark.conf.set("spark.panelkit.broadcastRows", "0")  # as for more series than can be sent to every task
    try:
        plan = _plan(outliers.zscore_filter(q.case_reports(spark, small_panel)))
    finally:
        spark.conf.unset("spark.panelkit.broadcastRows")
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_smoothing_carries_the_other_columns_as_one(spark, small_panel):
    """Every exchange, sort and window copies whole rows: 13 columns of their own would be copied one by one."""
    df = q.smooth_series(spark, small_panel)
    assert [len(i.split(", ")) for i in _exchange_inputs(_plan(df)) if "regiao" in i] == [6]
    assert df.columns[0] == "regiao" and df.select("codmun").distinct().count() == 10


def test_long_whole_input_series_is_sorted_in_tasks_of_bounded_size(spark, small_panel, monkeypatch):
    def smoothed():
        df = q.trailing_mean_global(spark, small_panel)
        written = next(name for name in df.inputFiles() if "positions" in name).rpartition("/")[0]
        sizes = [r["count"] for r in spark.read.parquet(written).groupBy("__blk").count().collect()]
        return sizes, sorted((r.data, r.municipio, r.casos_novos_suavizado) for r in df.where("casos_novos_suavizado IS NOT NULL").collect())

    _, usual = smoothed()
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 10)
    sizes, bounded = smoothed()
    assert len(sizes) > 15 and max(sizes) <= 30
    assert bounded == usual
