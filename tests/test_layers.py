import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.operators import reports, shaping
from panelkit.operators.smoothing import smooth_series
from panelkit.plans import layers
from panelkit.runtime import checkpoint_root, materialize
from panelkit.sources import tables
from tests.helpers import multiset, rows

NAMES = list(presets.PANEL_NAMES)


def _bronze_rows(n_days=20):
    # made-up daily reports for the tests; the figures are invented
    out = []
    for estado, municipio, coduf, base in (("PR", "Curitiba", 41, 30), ("PR", None, 41, 90), ("SP", "Santos", 35, 12)):
        for d in range(n_days):
            value = base + (d * 7) % 11 + (400 if d == 9 else 0)
            out.append((
                "Sul" if estado == "PR" else "Sudeste", estado, municipio, coduf, None if municipio is None else coduf * 1000,
                None, None, dt.date(2021, 2, 1) + dt.timedelta(days=d), 5, 1000, None, value, None, d % 3, None, None,
                None if municipio is None else "Metropolitana",
            ))
    return out


@pytest.fixture()
def bronze(spark, scratch):
    path = os.path.join(scratch, "bronze")
    tables.write_table(spark.createDataFrame(_bronze_rows(), presets.PANEL_SCHEMA), path, "overwrite")
    return path


def test_silver_has_26_columns_in_order(spark, bronze, scratch):
    silver = layers.silver_job(spark, bronze, os.path.join(scratch, "silver"))
    cols = spark.read.parquet(silver).columns
    kept = [n for n in NAMES if n not in ("recuperados_novos", "em_acompanhamento_novos")]
    assert cols == kept + list(presets.CALENDAR_COLUMNS) + ["z_score", "casos_novos_suavizado", "casos_acumulados_suavizado"]


def test_rerun_gives_the_same_tables(spark, bronze, scratch):
    silver, gold = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    results = []
    for _ in range(2):
        layers.silver_job(spark, bronze, silver)
        layers.gold_job(spark, silver, gold)
        results.append((
            multiset(spark.read.parquet(silver).collect()),
            rows(layers.read_region_totals(spark, gold).collect()),
            rows(layers.read_state_totals(spark, gold + "/").collect()),
        ))
    assert results[0] == results[1]
    assert [r[0] for r in results[0][1]] == ["Sudeste", "Sul"]


def test_delivery_is_appended_once(spark, bronze, scratch):
    delivery = spark.createDataFrame(_bronze_rows(3), presets.PANEL_SCHEMA)
    args = (bronze, os.path.join(scratch, "silver"), os.path.join(scratch, "gold"))
    first = rows(layers.delivery_rebuild(spark, delivery, "batch-2", *args).collect())
    again = rows(layers.delivery_rebuild(spark, delivery, "batch-2", *args).collect())
    assert spark.read.parquet(bronze).count() == 60 + 9
    assert first == again
    grown = spark.createDataFrame(_bronze_rows() + _bronze_rows(3), presets.PANEL_SCHEMA)
    assert first == rows(reports.region_totals(smooth_series(shaping.normalize(grown))).collect())


def test_delivery_with_other_columns_is_refused(spark, bronze, scratch):
    odd = spark.createDataFrame(_bronze_rows(1), presets.PANEL_SCHEMA).withColumn("extra", F.lit(1))
    with pytest.raises(tables.SchemaMismatchError):
        layers.delivery_rebuild(spark, odd, "odd", bronze, os.path.join(scratch, "s"), os.path.join(scratch, "g"))
    assert spark.read.parquet(bronze).count() == 60


def test_landing_to_gold_matches_in_memory_pipeline(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    data = _bronze_rows()
    reordered = list(reversed(NAMES))

    def text(v):
        return "" if v is None else str(v)

    for name, cols, part in (("a.csv", NAMES, data[:30]), ("b.csv", reordered, data[30:])):
        lines = [";".join(cols)] + [";".join(text(dict(zip(NAMES, r))[c]) for c in cols) for r in part]
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines))
    got = rows(layers.landing_to_gold(spark, landing, os.path.join(scratch, "work")).collect())
    bronze = spark.createDataFrame(data, presets.PANEL_SCHEMA)
    assert got == rows(reports.region_totals(smooth_series(shaping.normalize(bronze))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_constant_series_dropped_in_both_modes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(
            [("E", "fixa", dt.date(2020, 1, d), 5) for d in (1, 2, 3)] + [("E", "var", dt.date(2020, 1, d), d) for d in (1, 2, 3)],
            "estado string, municipio string, data date, casos_novos int",
        )
        out = smooth_series(df).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [(r.municipio, r.casos_novos) for r in out] == [("var", 2)]


def test_command_line_runs_the_layers(spark, bronze, scratch):
    from panelkit.__main__ import main

    silver, gold = os.path.join(scratch, "cli-silver"), os.path.join(scratch, "cli-gold")
    main(["silver", "--bronze", bronze, "--silver", silver], spark=spark)
    main(["gold", "--silver", silver, "--gold", gold], spark=spark)
    assert [r.regiao for r in layers.read_region_totals(spark, gold).collect()] == ["Sudeste", "Sul"]


def test_jobs_remove_their_intermediate_tables(spark, bronze, scratch):
    """Every series counts as long here, so silver takes the path that writes its positions."""
    materialize(spark.range(3), "kept")
    before = set(os.listdir(checkpoint_root(spark)))
    spark.conf.set("spark.panelkit.hotSeriesRows", "3")
    try:
        silver = layers.silver_job(spark, bronze, os.path.join(scratch, "long-silver"))
    finally:
        spark.conf.unset("spark.panelkit.hotSeriesRows")
    assert set(os.listdir(checkpoint_root(spark))) == before
    short = layers.silver_job(spark, bronze, os.path.join(scratch, "short-silver"))
    assert spark.read.parquet(silver).count() == spark.read.parquet(short).count() > 0
