import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.plans import layers
from panelkit.sources import catalog, tables

NAMES = list(presets.PANEL_NAMES)


def _line(values, names=NAMES):
    return ";".join(values[n] for n in names)


def _record(**over):
    # made-up report row for the tests; the place names are real, the figures are not
    base = {
        "regiao": "Norte", "estado": "PA", "municipio": "Belém", "coduf": "15", "codmun": "150140",
        "cod_regiao_saude": "15001", "nome_regiao_saude": "Metropolitana I", "data": "2020-07-01",
        "semana_epi": "27", "populacao_tcu_2019": "1492745", "casos_acumulados": "10", "casos_novos": "4",
        "obitos_acumulados": "1", "obitos_novos": "0", "recuperados_novos": "", "em_acompanhamento_novos": "",
        "interior_metropolitana": "Metropolitana",
    }
    base.update(over)
    return base


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_files_under_the_export_names_reach_gold(spark, scratch):
    names = presets.EXPORT_SCHEMA.fieldNames()
    rows = [_line(_record(casos_novos=str(n), data=f"2021-01-0{n}")) for n in (1, 2, 3)]
    folder = os.path.join(scratch, "landing")
    _write(folder, "a.csv", "\n".join([";".join(names), *rows]))
    bronze = layers.bronze_job(spark, folder, os.path.join(scratch, "bronze"), schema=presets.EXPORT_SCHEMA)
    silver = layers.silver_job(spark, bronze, os.path.join(scratch, "silver"))
    layers.gold_job(spark, silver, os.path.join(scratch, "gold"))
    totals = layers.read_region_totals(spark, os.path.join(scratch, "gold")).collect()
    assert [tuple(r) for r in totals] == [("Norte", 2)]  # 1 and 3 lie a deviation from the mean


@pytest.fixture()
def cut_anew(spark):
    """Call to make Spark cut files into other pieces than before, as it does when executors join or leave."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes")
    saved = {n: spark.conf.get(n, None) for n in names}

    def cut(size, pieces, cost="1"):
        for name, value in zip(names, (size, pieces, cost), strict=True):
            spark.conf.set(name, value)

    yield cut
    for name, value in saved.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _many_files(folder):
    """Ten files of different length with a damaged line and a repeated header each."""
    for f in range(10):
        names = NAMES if f % 2 else list(reversed(NAMES))
        rows = [_line(_record(casos_novos=str(1000 * f + i)), names) for i in range(20 + 13 * f)]
        _write(folder, f"{f}.csv", "\n".join([";".join(names), *rows, "cut", ";".join(names), ""]))
    return {1000 * f + i for f in range(10) for i in range(20 + 13 * f)}


def _frame(spark, n, extra=False):
    schema = "k int, v string" + (", x int" if extra else "")
    return spark.createDataFrame([(i, f"v{i}") + ((1,) if extra else ()) for i in range(n)], schema)


def test_append_twice_and_schema_check(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.write_table(_frame(spark, 3), path, "overwrite")
    tables.write_table(_frame(spark, 3), path, "append")
    assert tables.read_table(spark, path).count() == 6
    with pytest.raises(tables.SchemaMismatchError):
        tables.write_table(_frame(spark, 2, extra=True), path, "append")
    assert tables.read_table(spark, path).columns == ["k", "v"]
    assert tables.read_table(spark, path).count() == 6


def test_overwrite_modes(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.write_table(_frame(spark, 5), path, "overwrite")
    tables.write_table(_frame(spark, 2), path, "overwrite")
    assert tables.read_table(spark, path).count() == 2
    tables.write_table(_frame(spark, 9), path, "ignore")
    assert tables.read_table(spark, path).count() == 2
    with pytest.raises(Exception):
        tables.write_table(_frame(spark, 9), path, "errorifexists")


def test_append_once_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.write_table(_frame(spark, 3), path, "overwrite")
    assert tables.append_once(_frame(spark, 2), path, "d1") is True
    assert tables.append_once(_frame(spark, 2), path, "d1") is False
    assert tables.read_table(spark, path).count() == 5


def test_delivery_interrupted_before_its_move_is_present_once(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "t")
    tables.write_table(_frame(spark, 3), path, "overwrite")

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(tables.fs, "move_files", stop)
        with pytest.raises(OSError):
            tables.append_once(_frame(spark, 2), path, "d1")
    assert tables.read_table(spark, path).count() == 3
    assert tables.append_once(_frame(spark, 2), path, "d1") is True
    assert sorted(r.v for r in tables.read_table(spark, path).collect()) == ["v0", "v0", "v1", "v1", "v2"]


def test_delivery_is_present_once_after_a_merge_and_again_after_a_new_load(spark, scratch):
    path, names = os.path.join(scratch, "t"), "estado string, municipio string, data date, casos_novos int"
    stored, first, second = (spark.createDataFrame([("S", town, dt.date(2021, 1, 1), 1)], names) for town in "abc")
    tables.write_table(stored, path, "overwrite")
    tables.append_once(first, path, "d1")
    layers.merge_delivery(spark, second, path)
    assert tables.append_once(first, path, "d1") is False  # a restart of the earlier job
    assert sorted(r.municipio for r in tables.read_table(spark, path).collect()) == ["a", "b", "c"]
    tables.write_table(stored, path, "overwrite")  # a new load, without the deliveries
    assert tables.append_once(first, path, "d1") is True
    assert sorted(r.municipio for r in tables.read_table(spark, path).collect()) == ["a", "b"]


def test_catalog_import_replaces_schemas(spark, scratch):
    root = os.path.join(scratch, "tree")
    for schema, table, n in (("geo", "region", 5), ("geo", "nation", 25), ("sales", "orders", 7)):
        _frame(spark, n, extra=True).write.parquet(os.path.join(root, schema, table))
    first = {(r.schema_name, r.table_name): (r.row_count, r.column_count) for r in catalog.import_catalog(spark, root).collect()}
    assert first == {("geo", "region"): (5, 3), ("geo", "nation"): (25, 3), ("sales", "orders"): (7, 3)}
    again = os.path.join(scratch, "tree2")
    _frame(spark, 4).write.parquet(os.path.join(again, "geo", "region"))
    catalog.import_catalog(spark, again)
    assert spark.table("geo.region").columns == ["k", "v"]
    assert spark.table("geo.region").count() == 4


def test_catalog_import_checks_all_names_before_it_writes(spark, scratch):
    for table in ("good", "not-good", "z.z"):
        _frame(spark, 1).write.parquet(os.path.join(scratch, "checked_ns", table))
    with pytest.raises(ValueError, match="2 folder name"):
        catalog.import_catalog(spark, scratch)
    assert not spark.catalog.databaseExists("checked_ns")


def test_replace_catalog_table_creates_namespace(spark):
    catalog.replace_catalog_table(spark, _frame(spark, 3, extra=True).select("k"), "fresh_ns.t")
    catalog.replace_catalog_table(spark, _frame(spark, 2, extra=True), "fresh_ns.t")
    t = spark.table("fresh_ns.t")
    assert t.columns == ["k", "v", "x"] and t.count() == 2
