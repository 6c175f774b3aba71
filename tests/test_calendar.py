import datetime as dt

import pytest

from panelkit.functions.calendar import add_calendar_features
from panelkit import presets

CASES = [
    ("2020-02-29", "February", "Fevereiro", "Saturday", "Sábado", 6, "Verão"),
    ("2020-03-20", "March", "Março", "Friday", "Sexta-feira", 5, "Verão"),
    ("2020-03-21", "March", "Março", "Saturday", "Sábado", 6, "Outono"),
    ("2020-06-20", "June", "Junho", "Saturday", "Sábado", 6, "Outono"),
    ("2020-06-21", "June", "Junho", "Sunday", "Domingo", 0, "Inverno"),
    ("2020-09-20", "September", "Setembro", "Sunday", "Domingo", 0, "Inverno"),
    ("2020-09-21", "September", "Setembro", "Monday", "Segunda-feira", 1, "Primavera"),
    ("2020-12-20", "December", "Dezembro", "Sunday", "Domingo", 0, "Primavera"),
    ("2020-12-21", "December", "Dezembro", "Monday", "Segunda-feira", 1, "Verão"),
]


@pytest.mark.parametrize("as_text", [False, True])
def test_boundaries(spark, as_text):
    values = [(c[0] if as_text else dt.date.fromisoformat(c[0]),) for c in CASES] + [(None,)]
    df = spark.createDataFrame(values, "data string" if as_text else "data date")
    out = add_calendar_features(df)
    assert out.columns == ["data", *presets.CALENDAR_COLUMNS]
    got = {str(r.data): r for r in out.collect()}
    for iso, mes, mes_pt, dia, dia_pt, num, estacao in CASES:
        r = got[iso]
        assert (r.ano, r.mes, r.mes_numerico, r.mes_traduzido) == (2020, mes, int(iso[5:7]), mes_pt)
        assert (r.dia_semana, r.dia_semana_traduzido, r.dia_semana_numerico, r.estacao) == (dia, dia_pt, num, estacao)
    null = got["None"]
    assert [null[c] for c in presets.CALENDAR_COLUMNS[:-1]] == [None] * 7
    assert null.estacao == "Primavera"


def test_types(spark):
    df = add_calendar_features(spark.createDataFrame([(dt.date(2021, 1, 1),)], "data date"))
    types = dict(df.dtypes)
    assert types["ano"] == "int" and types["mes_numerico"] == "int" and types["dia_semana_numerico"] == "int"
