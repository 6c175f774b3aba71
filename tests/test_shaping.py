import datetime as dt

from panelkit import presets
from panelkit.operators import shaping


def test_unused_export_columns_go_and_the_rest_keep_their_order(spark):
    export = spark.createDataFrame([], presets.EXPORT_SCHEMA)
    left = shaping.drop_columns(export).columns
    assert len(left) == 15
    assert left == [name for name in export.columns if name not in presets.UNUSED_COLUMNS]


def test_drop_ignores_case_and_snake_spelling(spark):
    df = spark.createDataFrame([(1, 2, 3)], "RECUPERADOSNOVOS int, em_acompanhamento_novos int, casos int")
    assert shaping.drop_columns(df).columns == ["casos"]


# made-up export row for the tests; the figures are invented
EXPORT_ROW = ("Sul", "PR", "Vila Inventada", 41, 419999, 41077, "Serra; Leste", "2021-08-17", 33, 48211, 37, 2904, 61, 2, "Metropolitana")
EXPORT_SCHEMA = (
    "regiao string, estado string, municipio string, coduf int, codmun int, codRegiaoSaude int, "
    "nomeRegiaoSaude string, data string, semanaEpi int, populacaoTCU2019 int, casosNovos int, "
    "casosAcumulado int, obitosAcumulado int, obitosNovos int, `interior/metropolitana` string"
)


def test_full_rename(spark):
    out = shaping.rename_columns(spark.createDataFrame([EXPORT_ROW], EXPORT_SCHEMA))
    assert out.columns == [
        "regiao", "estado", "municipio", "coduf", "codmun", "cod_regiao_saude", "nome_regiao_saude", "data",
        "semana_epi", "populacao_tcu_2019", "casos_novos", "casos_acumulados", "obitos_acumulados",
        "obitos_novos", "interior_metropolitana",
    ]
    assert tuple(out.first()) == EXPORT_ROW


def test_partial_rename_keeps_values(spark):
    schema = (
        "codRegiaoSaude int, nomeRegiaoSaude string, semanaEpi int, populacaoTCU2019 int, casosNovos int, "
        "casosAcumulado int, obitosNovos int, `interior/metropolitana` string"
    )
    data = [(1, "R1", 1, 10, 1, 2, 0, "Interior"), (2, "R2", 2, 20, 3, 4, 1, "Metropolitana"), (3, None, 3, 30, 5, 6, 2, None)]
    df = spark.createDataFrame(data, schema)
    out = shaping.rename_columns(df)
    assert len(out.columns) == 8
    assert "casos_acumulados" in out.columns and "casosAcumulado" not in out.columns
    assert [tuple(r) for r in out.collect()] == data


def test_rename_ignores_case(spark):
    df = spark.createDataFrame([(1,)], "CASOSNOVOS int")
    assert shaping.rename_columns(df).columns == ["casos_novos"]


def _places(spark):
    return spark.createDataFrame(
        [
            ("SP", "Santos", dt.date(2020, 12, 31)),
            ("RJ", "Santos", dt.date(2020, 6, 1)),
            ("SP", "SANTOS", dt.date(2020, 6, 1)),
            ("SP", "Santos ", dt.date(2020, 6, 1)),
            ("SP", "Santos", dt.date(2021, 1, 1)),
            ("SP", "Santos", None),
            ("SP", None, dt.date(2020, 6, 1)),
        ],
        "estado string, municipio string, data date",
    )


def test_series_slice_matches_exact_name_before_cutoff(spark):
    out = shaping.series_slice(_places(spark), "Santos", "2021-01-01").collect()
    assert sorted((r.estado, r.data) for r in out) == [("RJ", dt.date(2020, 6, 1)), ("SP", dt.date(2020, 12, 31))]


def test_municipal_rows_keeps_empty_names(spark):
    df = spark.createDataFrame([("a",), ("",), (" ",), (None,)], "municipio string")
    assert shaping.municipal_rows(df).count() == 3


def test_most_reported_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,), (None,), (None,)], "municipio string")
    picked = spark.range(1).select(shaping.most_reported(df).alias("m")).first().m
    assert picked == "a"


def test_sorted_rows_puts_nulls_first(spark):
    df = spark.createDataFrame(
        [("SP", dt.date(2020, 1, 2)), (None, dt.date(2020, 1, 3)), ("AC", None), ("AC", dt.date(2020, 1, 1))],
        "estado string, data date",
    )
    out = [(r.estado, r.data) for r in shaping.sorted_rows(df, ["estado", "data"]).collect()]
    assert out == [(None, dt.date(2020, 1, 3)), ("AC", None), ("AC", dt.date(2020, 1, 1)), ("SP", dt.date(2020, 1, 2))]


def test_preview_rows_fixed_order(spark):
    df = spark.createDataFrame([(3, "c"), (1, "b"), (None, "z"), (1, "a")], "k int, v string")
    assert [tuple(r) for r in shaping.preview_rows(df, 3, ["k"]).collect()] == [(None, "z"), (1, "a"), (1, "b")]
    assert shaping.preview_rows(df, 10).count() == 4


def test_presets_rename_map_is_nine_pairs():
    assert len(presets.RENAME_MAP) == 9
    assert presets.RENAME_MAP["casosAcumulado"] == "casos_acumulados"
